"""Keyed ETL over landed API responses.

Per response: parse the body, read its records, normalise field names
(stripped, lower-cased), choose the key column, drop unusable and repeated
keys, validate, upsert the dataset's curated table and write an audit row.

Responses are processed together as one batch rather than one at a time:
the final curated state is, per key, the record from the newest response
containing it (by ``fetched_at``, then ``payload_id``), which is what loading
them one by one in that order leaves behind. Every per-response figure is an
aggregation keyed by response, and every per-key choice a ``max_by``
aggregation, so a response with a huge list or a key repeated in many
responses is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.functions import norm_lower, parse_iso_timestamp
from labweave.functions.numbers import parse_decimal
from labweave.operators.joins import bounded_broadcast
from labweave.operators.keyed import assign_ids, pick_per_key, prior_max
from labweave.operators.tables import GrowingTable
from labweave.session import new_run_dir, shared_dir
from labweave.sources import read_table
from labweave.sources.published import publish
from labweave.sources.payloads import (
    LOAD_ENVELOPES,
    flatten_records,
    named_value,
    normalized_name,
    normalized_names,
    parse_bodies,
    unwrap_records,
    usable_key_text,
)

log = logging.getLogger(__name__)

# Key candidates of the load, in the order they are tried.
KEY_CANDIDATES = ("id", "order_id", "result_id", "invoice_id", "uuid", "_id")
# Each dataset's own candidates (a subsequence of the above); others use all.
DATASET_KEYS = {
    "orders": KEY_CANDIDATES,
    "invoices": ("id", "invoice_id"),
    "results": ("id", "result_id"),
}
CURATED_FIELDS = {
    "orders": ("patient_id", "doctor_id", "test_type", "status", "performed_by_name", "created_at", "updated_at"),
    "invoices": ("order_id", "amount", "status", "created_at", "updated_at"),
    "results": ("order_id", "result_value", "result_status", "critical_flag", "performed_by_name",
                "created_at", "updated_at"),
}
DATASETS = tuple(CURATED_FIELDS)
# Failure names, in the order the checks run.
CHECKS = ("http_status", "not_json", "no_records", "name_collision", "no_key", "empty_after_cleanup")
PASSING_MAX_ROWS = 1_000_000
# An audited error is cut to so many characters.
ERROR_CHARS = 1000

PAYLOAD_COLUMNS = ("payload_id", "dataset", "fetched_at", "http_status")


def curated_schema(dataset: str) -> T.StructType:
    fields = [T.StructField("id", T.StringType())]
    for name in CURATED_FIELDS[dataset]:
        dtype = T.DecimalType(38, 9) if (dataset, name) == ("invoices", "amount") else T.StringType()
        fields.append(T.StructField(name, dtype))
    fields += [T.StructField("load_ts", T.TimestampNTZType()),
               T.StructField("payload_id", T.LongType()), T.StructField("record_pos", T.IntegerType())]
    return T.StructType(fields)


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("payload_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()), T.StructField("row_count", T.IntegerType()),
    T.StructField("load_status", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
AUDIT_COLUMNS = ["run_id", "payload_id", "dataset_name", "row_count", "load_status", "error_message"]


# Records and keys ------------------------------------------------------------

def load_elements(payloads: DataFrame) -> DataFrame:
    """The responses with ``json_ok``, and their records in the load reading."""
    return parse_bodies(payloads, LOAD_ENVELOPES, keep=PAYLOAD_COLUMNS).drop("record")


def load_records(payloads: DataFrame | None = None, elements: DataFrame | None = None) -> DataFrame:
    """Records of the load reading with their fields and usable key texts.

    ``names``/``values`` hold the fields with stripped, lower-cased names, and
    ``key_texts[i]`` is the usable text of candidate ``KEY_CANDIDATES[i]``.
    Names are normalised once per record; lookups are array positions.
    """
    elements = load_elements(payloads) if elements is None else elements
    named = elements.where("record_pos IS NOT NULL").select(
        *PAYLOAD_COLUMNS, "record_pos", "spelled", normalized_names(F.col("spelled")).alias("names"), "values")
    return named.withColumn("key_texts", F.array(
        *[usable_key_text(named_value(F.col("names"), F.col("values"), c)) for c in KEY_CANDIDATES]))


def _allowed(dataset: Column, cand: Column) -> Column:
    cond = F.lit(True)
    for name, keys in DATASET_KEYS.items():
        idx = [KEY_CANDIDATES.index(k) for k in keys]
        cond = F.when(dataset == name, cand.isin(*idx)).otherwise(cond)
    return cond


def key_stats(records: DataFrame) -> DataFrame:
    """Per response: record count and, for the default and the dataset's own
    candidate lists, the chosen key and its usable, unusable, repeated and
    distinct counts. Responses without records are absent.
    """
    long = records.select(*PAYLOAD_COLUMNS, F.posexplode("key_texts").alias("cand", "text"))
    per_text = long.groupBy(*PAYLOAD_COLUMNS, "cand", "text").agg(F.count(F.lit(1)).alias("n"))
    per_cand = per_text.groupBy(*PAYLOAD_COLUMNS, "cand").agg(
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("usable"),
        F.count("text").alias("distinct_keys"),
        F.sum("n").alias("rows"),
    )
    pick = F.struct("cand", "usable", "distinct_keys")
    has = F.col("usable") > 0
    stats = per_cand.groupBy(*PAYLOAD_COLUMNS).agg(
        F.max("rows").alias("rows_before"),
        F.min_by(pick, F.when(has, F.col("cand"))).alias("_default"),
        F.min_by(pick, F.when(has & _allowed(F.col("dataset"), F.col("cand")), F.col("cand"))).alias("_own"),
    )
    names = F.array(*[F.lit(c) for c in KEY_CANDIDATES])
    out = [F.col(c) for c in PAYLOAD_COLUMNS] + [F.col("rows_before")]
    for tag in ("_default", "_own"):
        p = F.col(tag)
        prefix = "own_" if tag == "_own" else ""
        out += [
            F.when(p.isNotNull(), F.element_at(names, p.getField("cand") + 1)).alias(f"{prefix}key_column"),
            p.getField("cand").alias(f"{prefix}key_index"),
            F.coalesce(p.getField("usable"), F.lit(0)).alias(f"{prefix}usable_keys"),
            F.coalesce(p.getField("distinct_keys"), F.lit(0)).alias(f"{prefix}rows_after"),
        ]
    return stats.select(out)


def name_collisions(records: DataFrame) -> DataFrame:
    """Responses in which two field names become equal once stripped and lower-cased."""
    names = records.select("payload_id", F.explode("spelled").alias("name"))
    variants = names.groupBy("payload_id", normalized_name(F.col("name")).alias("norm")).agg(
        F.count_distinct("name").alias("spellings"))
    return variants.where(F.col("spellings") > 1).select("payload_id").distinct().withColumn("collides", F.lit(True))


def validate_payloads(payloads: DataFrame | None = None, records: DataFrame | None = None,
                      elements: DataFrame | None = None) -> DataFrame:
    """One row per response with its figures and the first failing check (NULL if it loads).

    Pass ``elements`` (from ``load_elements``) to reuse bodies parsed once.
    """
    elements = load_elements(payloads) if elements is None else elements
    records = load_records(elements=elements) if records is None else records
    base = elements.where("record_pos IS NULL").select(*PAYLOAD_COLUMNS, "json_ok")
    stats = key_stats(records).drop("dataset", "fetched_at", "http_status")
    joined = base.join(stats, "payload_id", "left").join(name_collisions(records), "payload_id", "left")
    failure = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(~F.col("json_ok"), F.lit("not_json"))
        .when(F.coalesce(F.col("rows_before"), F.lit(0)) == 0, F.lit("no_records"))
        .when(F.coalesce(F.col("collides"), F.lit(False)), F.lit("name_collision"))
        .when(F.col("own_key_column").isNull(), F.lit("no_key"))
        .when(F.col("own_rows_after") == 0, F.lit("empty_after_cleanup"))
    )
    return joined.withColumn("failure", failure).withColumn("passed", F.col("failure").isNull())


def payload_key_choice(payloads: DataFrame) -> DataFrame:
    """Per response with status 200 and at least one record: the first default
    candidate with a usable value, and how many records have one."""
    s = key_stats(load_records(payloads))
    return s.where(F.col("http_status") == 200).select(
        "payload_id", "dataset", "key_column", F.col("usable_keys").cast("long").alias("usable_keys"))


def payload_key_stats(payloads: DataFrame) -> DataFrame:
    """Key cleanup counts per response whose default key column was found."""
    s = key_stats(load_records(payloads)).where((F.col("http_status") == 200) & F.col("key_column").isNotNull())
    return s.select(
        "payload_id", "key_column", F.col("rows_before").cast("long").alias("rows_before"),
        (F.col("rows_before") - F.col("usable_keys")).cast("long").alias("null_keys"),
        (F.col("usable_keys") - F.col("rows_after")).cast("long").alias("duplicate_keys"),
        F.col("rows_after").cast("long").alias("rows_after"),
    )


def payload_validation(payloads: DataFrame) -> DataFrame:
    return validate_payloads(payloads).select("payload_id", "dataset", "failure", "passed")


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record, accepting arrays, 'results' or 'data' envelopes and lone objects."""
    return unwrap_records(payloads)


def payload_flat_fields(payloads: DataFrame) -> DataFrame:
    return flatten_records(unwrap_records(payloads))


# Curated rows --------------------------------------------------------------

def _field(name: str) -> Column:
    return named_value(F.col("names"), F.col("values"), name)


def _curated_value(dataset: str, name: str) -> Column:
    text = _field(name)
    if (dataset, name) == ("invoices", "amount"):
        return parse_decimal(text, 38, 9)
    return text


def keyed_records(records: DataFrame, validation: DataFrame) -> DataFrame:
    """The records of passing responses that have a usable key, with it as ``id``."""
    passing = validation.where("passed").select("payload_id", F.col("own_key_index").alias("_key_index"))
    recs = records.join(bounded_broadcast(passing, PASSING_MAX_ROWS), "payload_id", "inner")
    return recs.withColumn("id", F.element_at("key_texts", F.col("_key_index") + 1)).where(F.col("id").isNotNull())


def curated_rows(records: DataFrame, validation: DataFrame, dataset: str) -> DataFrame:
    """The newest record per key of the dataset's passing responses, in the
    curated table's columns (plus its lineage: payload and record position)."""
    of_dataset = F.col("dataset") == dataset
    rows = keyed_records(records.where(of_dataset), validation.where(of_dataset)).select(
        "id", *[_curated_value(dataset, n).alias(n) for n in CURATED_FIELDS[dataset]],
        F.col("fetched_at").alias("load_ts"), "payload_id", "record_pos",
    )
    return newest_per_key(rows)


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Per id, the row of the newest response; within one response its first record."""
    order = [F.col("load_ts"), F.col("payload_id"), -F.col("record_pos")]
    return pick_per_key(rows, ["id"], order, last=True).select(rows.columns)


def curated_state(payloads: DataFrame, dataset: str) -> DataFrame:
    """The curated table that loading all responses in order leaves behind."""
    elements = load_elements(payloads)
    recs = load_records(elements=elements)
    return curated_rows(recs, validate_payloads(records=recs, elements=elements), dataset)


def payload_lateness(payloads: DataFrame) -> DataFrame:
    """Per dataset: how many loadable responses arrived out of fetch order, and
    which of their keys a load in arrival order would have set back.

    ``payload_id`` numbers responses in the order they landed. A loadable
    response is late when an earlier-landed loadable response of its dataset
    was fetched after it. A late response's key is set back when an
    earlier-landed response already carried the same key from a later fetch:
    loading in arrival order would replace the newer record with an older one,
    which is why the curated load orders by fetch time instead.
    """
    # Bodies are read once: their records feed both the checks and the keys, so
    # they are checkpointed (in spark.checkpoint.dir) rather than parsed per branch.
    shared_dir(payloads.sparkSession)
    elements = load_elements(payloads).checkpoint()
    recs = load_records(elements=elements)
    checked = validate_payloads(records=recs, elements=elements).where(F.col("passed"))
    responses = prior_max(checked.select("payload_id", "dataset", "fetched_at"), ["dataset"], "payload_id",
                          "fetched_at", name="fetched_before")
    per_response = responses.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("loaded_responses"),
        F.count_if(F.col("fetched_before") > F.col("fetched_at")).alias("late_responses"),
    )
    key_index = checked.select("payload_id", F.col("own_key_index").alias("_key_index"))
    keyed = recs.join(bounded_broadcast(key_index, PASSING_MAX_ROWS), "payload_id", "inner").select(
        "dataset", F.element_at("key_texts", F.col("_key_index") + 1).alias("id"), "payload_id", "fetched_at")
    # A key repeated inside one response counts once for that response.
    pairs = keyed.where(F.col("id").isNotNull()).distinct()
    set_back = prior_max(pairs, ["dataset", "id"], "payload_id", "fetched_at", name="fetched_before").where(
        F.col("fetched_before") > F.col("fetched_at"))
    per_key = set_back.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("set_back_records"), F.count_distinct("id").alias("set_back_keys"))
    out = per_response.join(per_key, "dataset", "left")
    return out.select(
        "dataset", F.col("loaded_responses").cast("long"), F.col("late_responses").cast("long"),
        F.coalesce("set_back_records", F.lit(0)).cast("long").alias("set_back_records"),
        F.coalesce("set_back_keys", F.lit(0)).cast("long").alias("set_back_keys"),
    )


# The audited load job ------------------------------------------------------

class CuratedStore:
    """The curated tables and the load audit under one folder.

    A load adds its newest row per key to a curated table and leaves earlier files alone; readers take each key's newest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.curated = {d: GrowingTable(spark, root, f"{d}_curated", curated_schema(d), newest_per_key) for d in DATASETS}
        self.audit = GrowingTable(spark, root, "etl_run_audit", AUDIT_SCHEMA)
        self.quarantine = GrowingTable(spark, root, "quarantine", QUARANTINE_SCHEMA)

    def create_if_absent(self) -> None:
        for t in [*self.curated.values(), self.audit, self.quarantine]:
            t.create_if_absent()


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("endpoint", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("failure", T.StringType()),
])


def apply_responses(spark: SparkSession, store: CuratedStore, payloads: DataFrame,
                    load_time: dt.datetime | None = None) -> int:
    """Load every response of ``payloads`` not yet audited; returns how many were audited.

    Order of writes: curated tables, then quarantine and audit. A stop between
    them leaves responses unaudited, and loading them again changes nothing,
    since a key only ever takes the row of its newest response. If a dataset's
    table can't be written, its responses are audited as failed with the error,
    and the other datasets load.
    """
    load_time = load_time or dt.datetime.now()
    audited = store.audit.read().select("payload_id")
    pending = payloads.join(audited, "payload_id", "left_anti")
    stage = f"{store.root}/_stage/{dt.datetime.now():%Y%m%d%H%M%S%f}"
    load_elements(pending).write.parquet(f"{stage}/elements")
    elements = spark.read.parquet(f"{stage}/elements")
    records = load_records(elements=elements)
    checked = validate_payloads(records=records, elements=elements)
    checked.write.parquet(f"{stage}/validation")
    checked = spark.read.parquet(f"{stage}/validation")
    if checked.limit(1).count() == 0:
        return 0
    broken = {}
    for dataset, table in store.curated.items():
        try:
            table.append(curated_rows(records, checked, dataset))
        except Exception as error:  # whatever stops one dataset is audited, and the others load
            log.exception("loading %s failed", dataset)
            broken[dataset] = f"table write failed: {type(error).__name__}: {error}"[:ERROR_CHARS]
    quarantined = store.quarantine.read().select("payload_id")
    failed = checked.where(~F.col("passed")).select("payload_id", "failure").join(quarantined, "payload_id", "left_anti")
    store.quarantine.append(pending.join(failed, "payload_id", "inner").select(*[f.name for f in QUARANTINE_SCHEMA]))
    last = store.audit.read().agg(F.max("run_id")).first()[0] or 0
    write_error = F.coalesce(*[F.when(F.col("dataset") == name, F.lit(text)) for name, text in broken.items()], F.lit(None).cast("string"))
    check_error = F.when(~F.col("passed"), F.concat(F.lit("failed check: "), F.col("failure")))
    checked = checked.withColumn("error", F.coalesce(check_error, write_error))
    loaded = F.col("error").isNull()
    numbered = assign_ids(checked, ["fetched_at", "payload_id"], start=last + 1, id_name="run_id")
    store.audit.append(numbered.select(
        "run_id", "payload_id", F.col("dataset").alias("dataset_name"),
        F.when(loaded, F.col("own_rows_after")).otherwise(F.lit(0)).cast("int").alias("row_count"),
        F.when(loaded, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("load_status"),
        F.col("error").alias("error_message"),
        F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
    ))
    return checked.count()


def curated_load_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load all landed responses into the curated tables and return the audit.

    Rerunning with the same ``store_dir`` resumes at the first unaudited
    response and leaves curated tables unchanged for responses already loaded.
    """
    store = CuratedStore(spark, store_dir or new_run_dir(spark, "curated_load"))
    store.create_if_absent()
    n = apply_responses(spark, store, read_table(spark, base_dir, "api_payloads"))
    log.info("audited %d responses into %s", n, store.root)
    return store.audit.read().select(AUDIT_COLUMNS)


def curated_table_after_load(spark: SparkSession, base_dir: str, dataset: str,
                             store_dir: str | None = None) -> DataFrame:
    store = CuratedStore(spark, store_dir or new_run_dir(spark, f"{dataset}_curated"))
    store.create_if_absent()
    apply_responses(spark, store, read_table(spark, base_dir, "api_payloads"))
    return store.curated[dataset].read()


# The typed invoice load ------------------------------------------------------

TYPED_INVOICE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("total", T.DecimalType(18, 2)), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("payload_id", T.LongType()), T.StructField("record_pos", T.IntegerType()),
])
TYPED_INVOICE_COLUMNS = ["id", "status", "total", "created_at", "updated_at", "load_ts"]


def typed_invoice_rows(payloads: DataFrame) -> DataFrame:
    """Newest typed row per invoice id over the invoice responses that pass:
    status 200, JSON, no colliding names, at least one record with a usable id."""
    inv = payloads.where((F.col("dataset") == "invoices") & (F.col("http_status") == 200))
    recs = load_records(inv)
    collided = name_collisions(recs)
    keyed = recs.withColumn("id", F.col("key_texts")[0]).join(collided, "payload_id", "left_anti")
    keyed = keyed.where(F.col("id").isNotNull())
    total = parse_decimal(_field("total"), 18, 2)  # rounded once, half away from zero
    rows = keyed.select(
        "id",
        norm_lower(_field("status")).alias("status"),
        F.coalesce(total, F.lit(0).cast("decimal(18,2)")).alias("total"),
        parse_iso_timestamp(_field("created_at")).alias("created_at"),
        parse_iso_timestamp(_field("updated_at")).alias("updated_at"),
        F.col("fetched_at").alias("load_ts"), "payload_id", "record_pos",
    )
    return newest_per_key(rows)


def typed_invoice_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the invoice responses into the typed invoice table (not the curated one)."""
    table = GrowingTable(spark, store_dir or new_run_dir(spark, "typed_invoices"), "invoices_typed",
                         TYPED_INVOICE_SCHEMA, newest_per_key)
    table.create_if_absent()
    table.append(typed_invoice_rows(read_table(spark, base_dir, "api_payloads")))
    return table.read().select(TYPED_INVOICE_COLUMNS)


# Entry points over a folder of tables --------------------------------------------

def _p(spark, base_dir):
    return read_table(spark, base_dir, "api_payloads")


def run_payload_records(spark, base_dir):
    return payload_records(_p(spark, base_dir))


def run_payload_flat_fields(spark, base_dir):
    return payload_flat_fields(_p(spark, base_dir))


def run_payload_key_choice(spark, base_dir):
    return payload_key_choice(_p(spark, base_dir))


def run_payload_key_stats(spark, base_dir):
    return payload_key_stats(_p(spark, base_dir))


def run_payload_validation(spark, base_dir, out_dir: str | None = None):
    """Validate every response and write the failing ones to a quarantine table."""
    payloads = _p(spark, base_dir)
    checked = payload_validation(payloads)
    out_dir = out_dir or new_run_dir(spark, "payload_validation")
    failing = payloads.join(checked.where(~F.col("passed")).select("payload_id", "failure"), "payload_id")
    publish(failing.select(*[f.name for f in QUARANTINE_SCHEMA]), f"{out_dir}/quarantine")
    return checked


def run_orders_curated(spark, base_dir):
    return curated_table_after_load(spark, base_dir, "orders").select(
        "id", *CURATED_FIELDS["orders"], "load_ts")


def run_invoices_curated(spark, base_dir):
    return curated_table_after_load(spark, base_dir, "invoices").select(
        "id", "order_id", "amount", "status", "created_at", "updated_at", "load_ts")


def run_results_curated(spark, base_dir):
    return curated_table_after_load(spark, base_dir, "results").select(
        "id", *CURATED_FIELDS["results"], "load_ts")


def run_payload_lateness(spark, base_dir):
    return payload_lateness(_p(spark, base_dir))

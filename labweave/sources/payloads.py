"""Landed API responses: unwrap bodies into records and flatten records.

Bodies are read in Python (``json_bodies``), since Spark's JSON functions rewrite
numbers and give up on very long texts. Each record becomes a row as soon as it is
read, so neither a long body nor a long list is ever held as a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labweave.functions.text import MISSING_KEY_TEXTS, strip_ws
from labweave.operators.util import spread
from labweave.sources.json_bodies import DECODER, JsonObject, find_records, read_record, render

# Envelope keys, in the order they are tried.
ANY_ENVELOPES = ("results", "data")
# The keyed load only knows the 'data' envelope; any other object is one record.
LOAD_ENVELOPES = ("data",)
# Records are passed on in groups of about so many characters.
GROUP_CHARS = 4_000_000

_PARSED = pa.schema([
    ("json_ok", pa.bool_()), ("record_pos", pa.int32()), ("record", pa.string()),
    ("spelled", pa.list_(pa.string())), ("values", pa.list_(pa.string())),
])
PARSED_COLUMNS = "json_ok boolean, record_pos int, record string, spelled array<string>, values array<string>"


def _utf8(text: str | None) -> str | None:
    """The text with half surrogate pairs, which JSON escapes can hold, replaced by '?'."""
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _body_rows(body: str | None, envelopes: Sequence[str]) -> Iterator[tuple]:
    found = None if body is None else find_records(body, envelopes)
    yield found is not None, None, None, None, None
    for position, start in found or []:
        record, fields = read_record(body, start)
        yield None, position, _utf8(record), [_utf8(name) for name in fields], [_utf8(value) for value in fields.values()]


def parse_bodies(payloads: DataFrame, envelopes: Sequence[str] = ANY_ENVELOPES,
                 keep: Sequence[str] = ("payload_id", "dataset")) -> DataFrame:
    """The responses and their records, each with the ``keep`` columns of its response.

    A response is a row with ``json_ok``, whether its body is valid JSON, and no
    ``record_pos``. A record has its index in the list (0 for a lone object), its
    JSON text, and the names of its fields as spelled beside their texts: strings
    as their content, other values as JSON text with numbers as written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(len(keep))
            kept = batch.select(range(len(keep)))
            for at in range(batch.num_rows):
                rows, size = [], 0
                for row in _body_rows(bodies[at].as_py(), envelopes):
                    rows.append(row)
                    size += len(row[2] or "")
                    if size >= GROUP_CHARS:
                        yield group(kept, at, rows)
                        rows, size = [], 0
                if rows:
                    yield group(kept, at, rows)

    def group(kept: pa.RecordBatch, at: int, rows: list[tuple]) -> pa.RecordBatch:
        owner = kept.take(pa.array([at] * len(rows), pa.int32()))
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), _PARSED, strict=True)]
        return pa.RecordBatch.from_arrays([*owner.columns, *columns], names=[*keep, *_PARSED.names])

    types = dict(payloads.dtypes)
    schema = ", ".join([*[f"{name} {types[name]}" for name in keep], PARSED_COLUMNS])
    return spread(payloads, "payload_id").select(*keep, "body").mapInArrow(read, schema)


def unwrap_records(payloads: DataFrame, envelopes: Sequence[str] = ANY_ENVELOPES,
                   keep: Sequence[str] = ("payload_id", "dataset")) -> DataFrame:
    """One row per record of every response: ``keep`` columns, ``record_pos``
    (index in its list, 0 for a lone object) and ``record`` (its JSON text).

    Arrays give their object elements; an object gives the list under the
    first envelope key that holds one, else itself. Bodies that are not JSON,
    empty lists and scalars give no rows.
    """
    return parse_bodies(payloads, envelopes, keep).where("record_pos IS NOT NULL").select(*keep, "record_pos", "record")


def normalized_name(name: Column) -> Column:
    """Field name stripped and lower-cased."""
    return F.lower(strip_ws(name))


def normalized_names(spelled: Column) -> Column:
    """Field names, stripped and lower-cased, in their order."""
    return F.transform(spelled, normalized_name)


def named_value(names: Column, values: Column, name: str) -> Column:
    """The value at the first position of ``name`` in ``names`` (aligned arrays)."""
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.element_at(values, pos.cast("int")))


def usable_key_text(text: Column) -> Column:
    """The stripped key text, NULL when it is blank or a missing-value word."""
    t = strip_ws(text)
    return F.when(t.isNotNull() & ~t.isin(*MISSING_KEY_TEXTS), t)


# Flattening ------------------------------------------------------------------

FLAT_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])


def flatten_record_text(text: str) -> list[tuple[str, str]]:
    """(dotted path, leaf JSON text) for every leaf of one JSON object text.

    Nested objects are walked; every other value, arrays included, is a leaf.
    An empty nested object gives nothing.
    """
    parsed = DECODER.decode(text)
    if not isinstance(parsed, JsonObject):
        return []
    out = []
    for key, value in parsed:
        if isinstance(value, JsonObject):
            out.extend(_walk(value, key))
        else:
            out.append((key, render(value)))
    return out


def _walk(obj: JsonObject, prefix: str):
    for key, value in obj:
        path = f"{prefix}.{key}"
        if isinstance(value, JsonObject):
            yield from _walk(value, path)
        else:
            yield path, render(value)


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [
            (pid, pos, path, value)
            for pid, pos, text in zip(pdf["payload_id"], pdf["record_pos"], pdf["record"])
            for path, value in flatten_record_text(text)
        ]
        yield pd.DataFrame(rows, columns=["payload_id", "record_pos", "path", "value"])


def flatten_records(records: DataFrame) -> DataFrame:
    """One row per leaf of each record: (payload_id, record_pos, path, value).

    Recursion to any depth is not expressible as one fixed projection, so a
    small per-record helper walks the JSON inside ``mapInPandas``; Spark still
    partitions the records, and batches cross the JVM boundary through Arrow.
    """
    return records.select("payload_id", "record_pos", "record").mapInPandas(_flatten_batches, FLAT_SCHEMA)

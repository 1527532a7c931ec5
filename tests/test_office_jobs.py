"""Delivery profiles, billing reconciliation, doctors' worklists and the research export."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from labweave.plans import reconciliation, research, worklists
from labweave.plans.errors import ValidationError
from labweave.sources import read_table


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_billing_findings(spark):
    orders = spark.createDataFrame([(1, " Published"), (1, "draft"), (2, "published"), (2, "published"), (3, "reviewed"), (4, None), (None, "published")], "order_id long, status string")
    invoices = [(2, 5), (2, None), (3, 1), (9, 2), (9, 3), (8, 4), (None, 7)]
    invoices = spark.createDataFrame([(order, None if amount is None else Decimal(amount)) for order, amount in invoices], "billed_order long, amount decimal(38,9)")
    got = {(row["order_id"], row["finding"]): (row["invoice_count"], row["billed_amount"]) for row in reconciliation.billing_findings(invoices, orders).collect()}
    assert got == {(1, "unbilled"): (0, 0), (2, "billed_repeatedly"): (2, 5), (9, "billed_repeatedly"): (2, 5), (9, "unknown_order"): (2, 5), (8, "unknown_order"): (1, 4)}


def check_worklists(lists: list, doctors: set) -> None:
    orders, critical, places = defaultdict(set), defaultdict(set), defaultdict(list)
    for row in lists:
        order = row["order_id"] if row["order_id"] is not None else ("alone", row["result_id"])
        orders[row["doctor_id"]].add(order)
        places[row["doctor_id"]].append(row)
        if row["is_critical"]:
            critical[row["doctor_id"]].add(order)
    assert sum(map(len, orders.values())) == len(set().union(*orders.values()))
    for dealt in (orders, critical):
        counts = [len(dealt[doctor]) for doctor in doctors]
        assert max(counts) - min(counts) <= 1
    for held in places.values():
        held.sort(key=lambda row: row["position"])
        assert [row["position"] for row in held] == list(range(1, len(held) + 1))
        keys = [(not row["is_critical"], row["performed_at"] is not None, row["performed_at"] or 0, row["result_id"]) for row in held]
        assert keys == sorted(keys)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_worklists_are_even_and_ordered(spark, which, request, tmp_path):
    base = request.getfixturevalue(which)
    lists = worklists.review_worklist_job(spark, base, str(tmp_path)).collect()
    doctors = {row["user_id"] for row in read_table(spark, base, "lab_users").where("lower(role) = 'doctor'").collect()}
    check_worklists(lists, doctors)
    open_results = read_table(spark, base, "lab_results").where("result_id IS NOT NULL").groupBy("result_id").agg({"doctor_reviewed_by": "count"}).where("`count(doctor_reviewed_by)` = 0")
    assert sorted(row["result_id"] for row in lists) == sorted(row["result_id"] for row in open_results.collect())
    results, users = read_table(spark, base, "lab_results"), read_table(spark, base, "lab_users")
    again = worklists.deal_worklists(results.unionByName(results).orderBy("value"), users.unionByName(users))
    assert rows(again) == sorted(map(tuple, lists), key=repr)


def test_worklists_need_a_doctor(spark, odd_dir):
    users = read_table(spark, odd_dir, "lab_users").where("lower(role) <> 'doctor'")
    with pytest.raises(ValidationError, match="doctor"):
        worklists.deal_worklists(read_table(spark, odd_dir, "lab_results"), users)


def test_research_export_withholds_small_groups(spark, tmp_path, sf001):
    # the secret is made up for the test
    got = research.research_export_job(spark, sf001, str(tmp_path), "test secret")
    assert got.columns == ["patient_code", "age_band", "gender", "test_type_id", "test_year", "numeric_value"]
    held = got.collect()
    groups = defaultdict(set)
    for row in held:
        groups[tuple(row)[1:5]].add(row["patient_code"])
    assert held and min(map(len, groups.values())) >= research.LEAST_PATIENTS
    profiles = Counter(row["user_id"] for row in read_table(spark, sf001, "lab_patients").collect())
    measured = research.measured_results(read_table(spark, sf001, "lab_results")).collect()
    everything = research.research_rows(read_table(spark, sf001, "lab_results"), read_table(spark, sf001, "lab_patients"), "other", least=1).collect()
    assert len(everything) == sum(profiles[row["patient_user_id"]] == 1 for row in measured)
    sizes = defaultdict(set)
    for row in everything:
        sizes[tuple(row)[1:5]].add(row["patient_code"])
    assert len(held) == sum(len(sizes[tuple(row)[1:5]]) >= research.LEAST_PATIENTS for row in everything)
    assert not {row["patient_code"] for row in held} & {row["patient_code"] for row in everything}

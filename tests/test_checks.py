"""Data tests against their reference statements, plus known-fault cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.operators import checks

CASES = [
    (jobs.check_unique_keys, "repeated_staged_keys"),
    (jobs.check_not_null, "orders_missing_customer"),
    (jobs.check_accepted_values, "unaccepted_order_statuses"),
    (jobs.check_relationships, "orders_with_unknown_customer"),
    (jobs.check_accepted_range, "lines_with_discount_out_of_range"),
    (jobs.check_expression, "fact_lines_with_negative_net"),
    (jobs.check_order_totals, "orders_off_line_totals"),
    (jobs.check_source_freshness, "source_freshness"),
    (jobs.run_data_tests, "data_test_results"),
]


def test_checks_catch_planted_faults(spark):
    rows = spark.createDataFrame(
        [(1, "a", Decimal("0.05")), (1, "b", Decimal("0.10")), (2, None, Decimal("-0.01")),
         (None, "z", Decimal("0.00")), (3, "c", None)],
        "k long, s string, d decimal(12,2)")
    assert {r.value: r.n_records for r in checks.check_unique(rows, "k").collect()} == {1: 2}
    assert checks.check_not_null(rows, "s").count() == 1
    assert {r.value for r in checks.check_accepted_values(rows, "s", ["a", "b"]).collect()} == {"z", "c"}
    assert [r.k for r in checks.check_accepted_range(rows, "d", "0", "0.10").collect()] == [2]
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert [r.k for r in checks.check_relationships(rows, "k", parent, "id").collect()] == [3]
    assert checks.check_expression(rows, F.col("d") >= 0).count() == 1


def test_order_totals_tolerance_is_strict(spark):
    fact = spark.createDataFrame(
        [(1, Decimal("10.00"), Decimal("9.000000")), (2, Decimal("10.00"), Decimal("8.999999")),
         (3, None, Decimal("1.000000")), (4, Decimal("5.00"), Decimal("6.500000"))],
        "order_key long, total_price decimal(12,2), total_amount decimal(38,6)")
    got = {r.order_key: r.difference for r in checks.check_order_totals(fact).collect()}
    assert got == {2: Decimal("1.000001"), 4: Decimal("-1.500000")}


def test_freshness_boundaries(spark):
    as_of = dt.datetime(2026, 7, 2, 3, 0, tzinfo=dt.timezone.utc)
    day = dt.timedelta(hours=24)

    def status(age):
        df = spark.createDataFrame([((as_of - age).replace(tzinfo=None),)], "_loaded_at timestamp")
        return checks.source_freshness(df, "s", as_of, day, 2 * day).first().status

    assert status(day) == "pass"
    assert status(day + dt.timedelta(seconds=1)) == "warn"
    assert status(2 * day) == "warn"
    assert status(2 * day + dt.timedelta(microseconds=1)) == "error"
    empty = spark.createDataFrame([], "_loaded_at timestamp")
    row = checks.source_freshness(empty, "s", as_of, day, 2 * day).first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "error")


def test_latest_rows_picks_the_newest_and_fails_on_conflicts(spark):
    from orderwell.functions import latest_rows

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = spark.createDataFrame(
        [(1, "a", None, t1), (1, "b", "x", t2), (1, "b", "x", t2), (2, None, "y", t1), (2, "y", None, t1 - dt.timedelta(1))],
        "k long, a string, b string, _loaded_at timestamp")
    got = {r.k: (r.a, r.b) for r in latest_rows(rows, ["k"]).collect()}
    assert got == {1: ("b", "x"), 2: (None, "y")}
    # NULL swapped between two columns still counts as a different row.
    clash = rows.unionByName(spark.createDataFrame([(2, "y", None, t1)], rows.schema))
    with pytest.raises(Exception, match="two different"):
        latest_rows(clash, ["k"]).collect()


def test_surrogate_key_hashes_the_dashed_text(spark):
    from orderwell.functions import surrogate_key

    row = spark.createDataFrame([(1, 1, None)], "a long, b int, c string").select(
        surrogate_key("a", "b").alias("k"), surrogate_key("a", "c").alias("with_null")).first()
    assert row.k == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert row.with_null != surrogate_key.__name__ and len(row.with_null) == 32

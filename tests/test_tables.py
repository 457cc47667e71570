"""Batches, raw-table management and landing files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.operators import updates
from orderwell.plans import reference_sql
from tests.compare import assert_same, duck, rows_of


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _blank_as_null(rows):
    from collections import Counter

    return Counter({tuple(None if v == "" else v for v in row): n for row, n in rows.items()})

CASES = [
    (jobs.split_orders_at_cutoff, "orders_split_at_cutoff"),
    (jobs.lines_of_order_batch, "lines_of_next_batch"),
    (jobs.ensure_raw_tables, "empty_raw_orders"),
    (jobs.bootstrap_history, "bootstrapped_history_orders"),
    (jobs.replace_reference_tables, "current_customer_copy"),
    (jobs.update_rows_where, "customer_one_moved_to_automobile"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_job_matches_reference(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), reference_sql(sql))


def test_ensure_keeps_an_existing_table(spark, sf001, scratch):
    orders, lines = f"{scratch}/o", f"{scratch}/l"
    first = jobs.ensure_raw_tables(spark, sf001, orders, lines)
    assert first.count() == 0 and first.columns[-2:] == ["_loaded_at", "_source_file"]
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet").limit(7)
    raw.write.mode("append").parquet(orders)
    again = jobs.ensure_raw_tables(spark, sf001, orders, lines)
    assert again.count() == 7
    assert spark.read.parquet(lines).count() == 0


def test_update_is_idempotent_and_ignores_nulls(spark):
    table = spark.createDataFrame([(1, "A"), (2, "B"), (None, "C")], "k long, seg string")
    once = updates.update_where(table, F.col("k") == 1, {"seg": "AUTOMOBILE"})
    twice = updates.update_where(once, F.col("k") == 1, {"seg": "AUTOMOBILE"})
    assert rows_of(once) == rows_of(twice)
    assert sorted(rows_of(once), key=str) == sorted([(1, "AUTOMOBILE"), (2, "B"), (None, "C")], key=str)
    none = updates.update_where(table, F.col("k") == 9, {"seg": "X"})
    assert rows_of(none) == rows_of(table)

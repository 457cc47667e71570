"""Jobs move no more data than they need: what their plans shuffle, sort and write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.streaming import DataStreamWriter

from orderwell.operators.batches import lines_for_orders
from orderwell.plans import marts, quarantine
from orderwell.sources.tables import read_table
from orderwell.streaming.file_loader import load_new_files


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def raw(spark, tiny):
    return {name: read_table(spark, tiny, name) for name in
            ("raw_orders", "raw_lineitem", "customer_feed", "geo_nations", "geo_regions")}


def test_the_line_key_is_hashed_after_the_join(raw):
    above, below = optimized(marts.order_items_enriched(raw["raw_lineitem"], raw["raw_orders"])).split("Join Inner", 1)
    assert "md5(" in above and "md5(" not in below


def test_lines_of_a_batch_are_not_sorted(spark, raw):
    plan = lines_for_orders(raw["raw_lineitem"], raw["raw_orders"])._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_a_load_looks_up_many_files_in_few_tasks(spark, scratch, monkeypatch):
    runs, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda *args: runs.append(start(*args)) or runs[-1])
    numbers = spark.range(70)
    numbers.repartitionByRange(70, "id").write.option("header", True).csv(f"{scratch}/in/batch_1")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    load_new_files(spark, f"{scratch}/in", numbers.schema, f"{scratch}/raw", f"{scratch}/checkpoint", dt.datetime(2026, 5, 20))
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/raw").collect()) == list(range(70))
    seen = spark.sparkContext.statusTracker()
    tasks = [seen.getStageInfo(k).numTasks for job in seen.getJobIdsForGroup(str(runs[0].runId)) for k in seen.getJobInfo(job).stageIds]
    assert len(tasks) == 2 and max(tasks) < 20  # one stage looks the files up, one loads them
    assert spark.conf.get(setting) == before

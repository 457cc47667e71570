"""Inputs that arrive late or oddly typed still count."""

from __future__ import annotations

import datetime as dt
import json
from pyspark.sql import types as T
from orderwell.sources.run_results import read_run_results, unreadable_runs
from orderwell.streaming import file_loader
from orderwell.streaming.file_loader import load_new_files


def _set_time(spark, folder: str, when: dt.datetime) -> None:
    """Date all files of a landed folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(path):
        files.setTimes(status.getPath(), int(when.timestamp() * 1000), -1)


def test_a_file_older_than_the_newest_loaded_one_still_loads(spark, scratch):
    schema = T.StructType([T.StructField("a", T.LongType())])
    now = dt.datetime(2026, 5, 20)
    for k, age in enumerate((0, 10)):
        landed = f"{scratch}/landed/batch_{k}"
        spark.range(k, k + 1).toDF("a").coalesce(1).write.option("header", True).option("compression", "gzip").csv(landed)
        _set_time(spark, landed, now - dt.timedelta(days=age))
        load_new_files(spark, f"{scratch}/landed/*", schema, f"{scratch}/raw", f"{scratch}/checkpoint", now)
    assert sorted(r.a for r in spark.read.parquet(f"{scratch}/raw").collect()) == [0, 1]


def test_a_load_looks_only_into_folders_that_changed(spark, scratch, monkeypatch):
    schema = T.StructType([T.StructField("a", T.LongType())])
    looked, rows = [], file_loader.landed_rows
    monkeypatch.setattr(file_loader, "landed_rows", lambda s, source, *rest: looked.append(source) or rows(s, source, *rest))

    def land(k, folder):
        spark.range(k, k + 1).toDF("a").coalesce(1).write.mode("append").option("header", True).option("compression", "gzip").csv(folder)

    def load():
        load_new_files(spark, f"{scratch}/in", schema, f"{scratch}/raw", f"{scratch}/checkpoint", dt.datetime(2026, 5, 20))
        return sorted(r.a for r in spark.read.parquet(f"{scratch}/raw").collect())

    for k in range(3):
        land(k, f"{scratch}/in/batch_{k}/part")
    assert load() == [0, 1, 2]
    land(3, f"{scratch}/in/batch_3")
    assert load() == [0, 1, 2, 3]
    # A file may also come late, into an old folder and below it.
    land(4, f"{scratch}/in/batch_1/part")
    land(5, f"{scratch}/in/odd[5]")
    assert load() == load() == [0, 1, 2, 3, 4, 5]
    land(6, f"{scratch}/in/batch_1/part")
    assert load() == [0, 1, 2, 3, 4, 5, 6]
    assert looked == [f"{scratch}/in{x}" for x in ("", "/{batch_3}", "", "/{batch_1}")]
    # Without the note, or with files beside the folders, all is looked through, and nothing is loaded twice.
    land(7, f"{scratch}/in")
    assert load() == load() == [0, 1, 2, 3, 4, 5, 6, 7]


def test_a_run_document_with_one_odd_value_keeps_its_nodes(spark):
    def node(time):
        return {"unique_id": "model.a.b", "status": "success", "execution_time": time}

    documents = [("odd", json.dumps({"results": [node("soon"), node(1.5), node("2")]})),
                 ("stray", json.dumps({"results": [node(1)]}) + " and more"), ("cut", '{"results": [')]
    uploads = spark.createDataFrame(documents, "run_id string, document string")
    assert [(r.run_id, r.execution_time) for r in read_run_results(uploads).orderBy("position").collect()] == [
        ("odd", None), ("odd", 1.5), ("odd", 2.0)]
    assert {r.run_id for r in unreadable_runs(uploads).collect()} == {"stray", "cut"}

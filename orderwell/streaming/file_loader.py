"""Load newly landed CSV files into an append-only raw table, each file exactly once.

The loader is a file stream run with an ``availableNow`` trigger: it takes
every file that its checkpoint has not seen, appends the rows, commits, and
stops.  The checkpoint remembers loaded files across runs, stops and crashes,
so a rerun adds nothing and loses nothing.  Records are parsed in FAILFAST
mode: one malformed record (a field that does not convert, or a wrong field
count) fails the run, and the Parquet sink's commit log keeps every file of
the failed batch invisible.  A file repaired in place is taken by the next
run, which replays the planned batch.

A file stream names every file below its source to the driver on each run.  So a run looks only
into the folders that changed since the last finished one: beside the checkpoint's own files, the loader
notes how many files and bytes each folder held, and when it last changed.  If that note is lost, all are looked through.

Spark then looks up every file to load in a task of its own, and what a task reports to the driver is several times
larger than what it found.  So a run lets few tasks look up many files each.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.sources.landing import CSV_READ_OPTIONS


#: The note on folders, in the checkpoint.
FOLDERS = "landed-folders.json"
#: Characters that mean something in a path pattern.
GLOB = r"[\\{}\[\]*?,^]"
#: Spark's setting for the most tasks that look up files, and what a run sets it to on clusters of fewer cores.
LOOKUP_TASKS, FEW_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 8


class LoadFailed(RuntimeError):
    """A load run stopped on a malformed record; nothing of the run was committed."""


def landed_rows(spark: SparkSession, source_dir: str, schema: T.StructType,
                loaded_at: dt.datetime, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of landed rows, stamped with the run's time and their file's path."""
    # By default a file stream passes over files a week older than the newest; copies keep their old times.
    reader = (spark.readStream.schema(schema).options(**CSV_READ_OPTIONS).option("mode", "FAILFAST")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir).select(
        *schema.fieldNames(),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
        F.col("_metadata.file_path").alias("_source_file"),
    )


def _noted_folders(spark: SparkSession, checkpoint: str) -> dict[str, list[int]]:
    """What each folder held when the last finished run began; nothing if that isn't known."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/{FOLDERS}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    stream = files.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    except ValueError:  # the run stopped while it wrote the note
        return {}
    finally:
        stream.close()


def _note_folders(spark: SparkSession, checkpoint: str, folders: dict[str, list[int]]) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/{FOLDERS}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(json.dumps(folders), "utf-8"))
    finally:
        stream.close()


def landed_folders(spark: SparkSession, source_dir: str) -> dict[str, list[int]] | None:
    """Files, bytes and time of change of each folder in ``source_dir``; None if files lie beside the folders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    found = {}
    for entry in files.listStatus(path):
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):  # file streams pass over these
            continue
        if not entry.isDirectory():
            return None
        held = files.getContentSummary(entry.getPath())
        found[name] = [held.getFileCount(), held.getLength(), entry.getModificationTime()]
    return found


@contextmanager
def few_lookup_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, look up files in about as many tasks as the cluster runs at once, or fewer if the session says so."""
    most = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, min(int(most), max(FEW_TASKS, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LOOKUP_TASKS, most)


def load_new_files(spark: SparkSession, source_dir: str, schema: T.StructType, target: str,
                   checkpoint: str, loaded_at: dt.datetime,
                   max_files_per_trigger: int | None = None) -> None:
    """Append the rows of every file below ``source_dir`` not loaded before, then stop.

    Raises :class:`LoadFailed` when a malformed record stops the run.
    """
    folders, changed = landed_folders(spark, source_dir), source_dir
    if folders:
        noted = _noted_folders(spark, checkpoint)
        names = sorted(name for name, held in folders.items() if noted.get(name) != held)
        if not names:
            return
        if len(names) < len(folders) and not re.search(GLOB, "".join(names)):
            changed = f"{source_dir}/{{{','.join(names)}}}"
    with few_lookup_tasks(spark):
        query = (landed_rows(spark, changed, schema, loaded_at, max_files_per_trigger)
                 .writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start(target))
        try:
            query.awaitTermination()
        except Exception as err:
            raise LoadFailed(f"load of {source_dir} stopped on a malformed record: {err}") from err
    if query.exception() is not None:
        raise LoadFailed(f"load of {source_dir} stopped on a malformed record: {query.exception()}")
    if folders:
        _note_folders(spark, checkpoint, folders)


def read_raw(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a raw table written by the loader (empty before the first load)."""
    from orderwell.sources.sinks import read_stored

    stored = read_stored(spark, target)
    if stored is None:
        full = T.StructType(schema.fields + [T.StructField("_loaded_at", T.TimestampType()),
                                             T.StructField("_source_file", T.StringType())])
        return spark.createDataFrame([], full)
    return stored

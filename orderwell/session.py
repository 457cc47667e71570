"""Session settings and the shared work folder.

The settings favour large inputs: adaptive execution re-plans joins and
coalesces or splits shuffle partitions at run time, skewed join partitions are
split, stored tables are compressed with zstd, unreferenced checkpoints are
cleaned up, and every instant is read and written in UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    # Checkpoint files are removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Plans of many columns are built much faster without recording where each was written.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderwell",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, checkpoints and landing files.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``).  Only
    when the session names none, as in a local test session, a fresh local
    folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


# Folders handed out by fresh_dir in this process; only these may be removed.
_MADE: set[str] = set()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root, for one job run."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`fresh_dir` handed out in this process.

    Any other path is refused, so a job can only clean up after itself.
    """
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _MADE.discard(path)

"""Reports over flattened model-run results (see :mod:`orderwell.sources.run_results`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Node statuses that are not problems, and those that fail a run.
OK_STATUSES = ["success", "pass"]
FAILING_STATUSES = ["error", "fail"]


def _is_problem():
    return F.coalesce(~F.col("status").isin(OK_STATUSES), F.lit(True))


def run_summary(nodes: DataFrame) -> DataFrame:
    """Per run: node count, problem count (any status but success or pass) and a failed flag."""
    return nodes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(_is_problem()).alias("problems"),
        F.coalesce(F.bool_or(F.col("status").isin(FAILING_STATUSES)), F.lit(False)).alias("failed"),
    )


def run_problems(nodes: DataFrame, message_chars: int = 80) -> DataFrame:
    """Every node that did not succeed: upper-case status and the start of its message."""
    return nodes.where(_is_problem()).select(
        "run_id", F.upper("status").alias("status"), "unique_id",
        F.substring(F.coalesce(F.col("message"), F.lit("")), 1, message_chars).alias("message"),
    )


def slowest_nodes(nodes: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` slowest nodes of each run, named by the third part of their id.

    Ties go to the earlier node.  The rank filter lets Spark keep only the
    top rows of each run before the shuffle.
    """
    order = Window.partitionBy("run_id").orderBy(F.col("execution_time").desc(), F.col("position"))
    ranked = nodes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "run_id", F.col("rank").cast("int").alias("rank"),
        F.get(F.split("unique_id", r"\."), 2).alias("node"), "execution_time",
    )


FAILED, GOOD = ("error", "fail"), ("success", "pass", "warn")


def failure_episodes(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Each time a node broke: since when, for how many runs, and when it recovered.

    ``nodes`` are executed nodes, ``runs`` has run_id and generated_at of the runs to look at.  An episode is
    a node's series of failed runs, in order of time, with no good run between them.  Runs that
    skipped the node or lack it neither end nor lengthen one.

    Returns (unique_id, first_failed_run, failing_since, failed_runs, recovered_at), the last NULL while it fails.
    """
    telling = nodes.where(F.col("unique_id").isNotNull() & F.col("status").isin(*FAILED, *GOOD))
    seen = telling.join(runs.select("run_id", "generated_at").dropDuplicates(["run_id"]), "run_id").groupBy(
        "unique_id", "generated_at", "run_id").agg(F.bool_or(F.col("status").isin(*FAILED)).alias("failed"))
    earlier = Window.partitionBy("unique_id").orderBy("generated_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    # A good run has as many good runs before it as the failures it ends.
    series = seen.withColumn("series", F.count_if(~F.col("failed")).over(earlier))
    first = F.min(F.when(F.col("failed"), F.struct("generated_at", "run_id")))
    return series.groupBy("unique_id", "series").agg(
        first.alias("first"), F.count_if("failed").alias("failed_runs"),
        F.max(F.when(~F.col("failed"), F.col("generated_at"))).alias("recovered_at")).where("failed_runs > 0").select(
        "unique_id", F.col("first.run_id").alias("first_failed_run"), F.col("first.generated_at").alias("failing_since"),
        "failed_runs", "recovered_at")

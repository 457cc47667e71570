"""Scan uploaded model-run results into one row per executed node.

Documents are parsed with Spark's JSON reader against a fixed schema; the
parse runs in every task, so no document passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.schemas import RUN_DOCUMENT


def _is_json(document: str) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops after the first value, so what follows it only shows inside brackets.
    """
    in_list = F.concat(F.lit("["), document, F.lit("]"))
    in_object = F.concat(F.lit('{"document":'), document, F.lit("}"))
    return F.try_parse_json(in_list).isNotNull() & F.try_parse_json(in_object).isNotNull()


def _parsed(run_results: DataFrame) -> DataFrame:
    # Uploads of one run are copies, so each run's document is parsed once.
    return run_results.dropDuplicates(["run_id"]).select(
        "run_id", _is_json("document").alias("valid"), F.from_json("document", RUN_DOCUMENT).alias("doc"))


def read_run_results(run_results: DataFrame) -> DataFrame:
    """One row per node of every readable document.

    Columns: ``run_id, position`` (0-based place in the results array),
    ``unique_id, status, execution_time, message``.  A document that is not
    valid JSON gives no rows, and a field of an unexpected type is NULL or its
    text; a run uploaded more than once counts once
    (uploads of one run id are copies).
    """
    readable = _parsed(run_results).where("valid")
    nodes = readable.select("run_id", F.posexplode("doc.results").alias("position", "node"))
    return nodes.select(
        "run_id", F.col("position").cast("int").alias("position"),
        F.col("node.unique_id").alias("unique_id"), F.col("node.status").alias("status"),
        F.col("node.execution_time").try_cast("double").alias("execution_time"), F.col("node.message").alias("message"),
    )


def unreadable_runs(run_results: DataFrame) -> DataFrame:
    """Run ids whose uploaded document is not valid JSON."""
    return _parsed(run_results).where("not valid").select("run_id")

"""The customer history (type 2), kept as a stored table between runs.

The history is a catalog table parted by ``closed_month``: 'open' holds every open
version, 'yyyy-MM' the versions closed in that month.  A run reads only the open versions and the
current month's closed ones, writes both to a new folder, and lets the table read them from there, closed
versions first.  A run that stops in between leaves versions both closed and open; until the next
run has finished, those count as open, so none is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.operators.snapshot import snapshot_check, version_id
from orderwell.operators.upsert import unique_by_key
from orderwell.plans.staging import CUSTOMER_SELECT, stage_customers
from orderwell.sources import catalog

CUSTOMER_KEY = "customer_key"
# Columns whose change opens a new customer version.
CUSTOMER_CHECK_COLUMNS = ["market_segment", "account_balance", "customer_address"]
PART = "closed_month"
OPEN = "open"
#: Table property that names the months of closed versions that a run is about to replace.
UNFINISHED = "unfinished_months"


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.when(F.col("valid_to").isNull(), F.lit(OPEN))
                         .otherwise(F.date_format("valid_to", "yyyy-MM")))


def _months(spark: SparkSession, table: str) -> list[str]:
    return [m for m in catalog.properties(spark, table).get(UNFINISHED, "").split(",") if m]


def _settled(stored: DataFrame, months: list[str]) -> DataFrame:
    """The history without versions that a stopped run had closed but that are still open."""
    if not months:
        return stored
    still_open = stored.where(F.col(PART) == OPEN).select("version_id")
    touched = F.col(PART).isin(months)
    return stored.where(~touched).unionByName(stored.where(touched).join(still_open, "version_id", "left_anti").select(*stored.columns))


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    stored = catalog.read(spark, table)
    return None if stored is None else _settled(stored, _months(spark, table)).drop(PART)


def customers_to_compare(customer_feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staged current rows of all customers delivered up to ``as_of``.

    A delivery can arrive after a later run than its stamp says, so stamps
    don't tell which customers are new to the history: all are compared.
    """
    feed = customer_feed.where(F.col("_loaded_at") <= F.lit(as_of).cast("timestamp"))
    return stage_customers(feed)


def snapshot_customers(spark: SparkSession, staged_customers: DataFrame, table: str,
                       as_of: dt.datetime) -> DataFrame:
    """One snapshot run at ``as_of`` over the staged current customers; returns the stored history."""
    stored = catalog.read(spark, table)
    if stored is None:
        after = _with_part(snapshot_check(None, staged_customers, CUSTOMER_KEY, CUSTOMER_CHECK_COLUMNS, as_of))
        catalog.create_partitioned(spark, table, after.schema, PART)
        months = []
    else:
        unfinished = _months(spark, table)
        months = sorted({*unfinished, f"{as_of:%Y-%m}"})
        settled = _settled(stored, unfinished)
        open_rows, closed = (settled.where(part).drop(PART) for part in (F.col(PART) == OPEN, F.col(PART).isin(months)))
        after = _with_part(closed.unionByName(snapshot_check(open_rows, staged_customers, CUSTOMER_KEY, CUSTOMER_CHECK_COLUMNS, as_of)))
    path, seen = catalog.write_parts(after, PART, table)
    catalog.note(spark, table, {UNFINISHED: ",".join(months)})
    catalog.drop_parts(spark, table, PART, set(months) - set(seen["parts"]))
    catalog.switch_parts(spark, table, PART, path, sorted(seen["parts"], key=lambda part: part == OPEN))
    catalog.note(spark, table, {UNFINISHED: None})
    return read_history(spark, table)


def history_of_deliveries(customer_feed: DataFrame) -> DataFrame:
    """The history that a snapshot run after each delivery would have left, in one pass over all deliveries.

    Use it to start a history or to rebuild one.  A customer's deliveries are few, so they are ordered in one task.
    """
    in_order = Window.partitionBy("c_custkey").orderBy("_loaded_at")
    rows = unique_by_key(customer_feed, ["c_custkey", "_loaded_at"])
    watched = ["c_mktsegment", "c_acctbal", "c_address"]
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in watched))
    opened = rows.withColumn("_opens", (F.row_number().over(in_order) == 1) | ~same).where("_opens").withColumn(
        "_until", F.lead("_loaded_at").over(in_order))
    return opened.select("*", version_id("c_custkey", F.col("_loaded_at")).alias("version_id")).selectExpr(
        *CUSTOMER_SELECT, "version_id", "_loaded_at AS valid_from", "_until AS valid_to")

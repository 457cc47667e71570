"""Operational reports over warehouse metering, query history and the file load log.

Every report takes its clock (``as_of``) as an argument.  Trailing windows
have an inclusive lower bound and no upper bound.  Logs may hold exact
repeats; each report counts such a row once.  A log row is identified by its
natural key (warehouse and hour for metering; table, file and load time for
the load log), and rows sharing that key are copies, so repeats are dropped
on the key alone and the scan reads only the columns a report uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions import round_half_up, since
from orderwell.functions.columns import ratio_half_up

GIB = 1024 ** 3
HOUR_US = 3_600_000_000
METERING_KEY = ["warehouse_name", "start_time"]
LOAD_LOG_KEY = ["table_name", "file_name", "last_load_time"]


def credits_by_warehouse(metering: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Credits per warehouse over the trailing ``days``, to 2 places, highest first."""
    recent = metering.where(since(F.col("start_time"), as_of, days=days)).dropDuplicates(METERING_KEY)
    return (recent.groupBy("warehouse_name")
            .agg(round_half_up(F.sum("credits_used"), 2).alias("credits"))
            .orderBy(F.col("credits").desc(), F.col("warehouse_name")))


def credits_by_day(metering: DataFrame, warehouse: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Credits per UTC day of one warehouse over the trailing ``days``; idle days have no row."""
    recent = (metering.where((F.col("warehouse_name") == warehouse)
                             & since(F.col("start_time"), as_of, days=days))
              .dropDuplicates(METERING_KEY))
    return (recent.groupBy(F.to_date("start_time").alias("day"))
            .agg(round_half_up(F.sum("credits_used"), 2).alias("credits"))
            .orderBy("day"))


def credits_by_query_tag(metering: DataFrame, query_history: DataFrame) -> DataFrame:
    """Metered credits of each warehouse, charged to the query tags that used it.

    A metered span's credits are shared among the queries that ran on the warehouse in it, by running time.
    Spans in which none ran form one row per warehouse with ``idle`` true.  Tags count as logged.
    Returns (warehouse_name, idle, query_tag, credits, queries).

    Spans and queries meet by warehouse and clock hour: each is cut at full hours, so a pair is compared
    only in the hours that both touch, and a long query shares in each of its spans.
    """
    def by_hour(rows: DataFrame, prefix: str) -> DataFrame:
        hour = F.explode(F.expr(f"sequence({prefix}_from div {HOUR_US}, greatest({prefix}_from, {prefix}_to - 1) div {HOUR_US})"))
        return rows.withColumn("hour", hour).withColumns({
            f"{prefix}_from": F.greatest(f"{prefix}_from", F.col("hour") * HOUR_US),
            f"{prefix}_to": F.least(f"{prefix}_to", (F.col("hour") + 1) * HOUR_US)})

    span = by_hour(metering.dropDuplicates(METERING_KEY).select(
        "warehouse_name", F.unix_micros("start_time").alias("span"), F.col("credits_used").cast("double").alias("credits_used"),
        F.unix_micros("start_time").alias("span_from"), F.unix_micros("end_time").alias("span_to")), "span")
    ran = by_hour(query_history.where("end_time > start_time and warehouse_name is not null").select(
        "warehouse_name", "query_id", "query_tag", F.unix_micros("start_time").alias("ran_from"),
        F.unix_micros("end_time").alias("ran_to")), "ran")
    both = F.least("span_to", "ran_to") - F.greatest("span_from", "ran_from")
    used = span.join(ran, ["warehouse_name", "hour"], "left").withColumn(
        "us", F.when(F.col("query_id").isNotNull(), F.greatest(both, F.lit(0))).otherwise(0))
    shares = used.groupBy("warehouse_name", "span", "credits_used", "query_tag").agg(F.sum("us").alias("us"))
    whole = F.sum("us").over(Window.partitionBy("warehouse_name", "span"))
    idle = F.col("whole") == 0
    charged = shares.withColumn("whole", whole).where(idle | (F.col("us") > 0)).select(
        "warehouse_name", idle.alias("idle"), F.when(~idle, F.col("query_tag")).alias("query_tag"), "span",
        F.when(~idle, F.col("credits_used") * F.col("us") / F.col("whole")).otherwise(F.col("credits_used")).alias("credits"))
    # An idle span has a row for each tag that only ran beside it in the same hour.
    charged = charged.dropDuplicates(["warehouse_name", "idle", "query_tag", "span"]).drop("span").withColumn("queries", F.lit(0).cast("long"))
    queries = used.where("us > 0").groupBy("warehouse_name", "query_tag").agg(F.count_distinct("query_id").alias("queries")).select(
        "warehouse_name", F.lit(False).alias("idle"), "query_tag", F.lit(0.0).alias("credits"), "queries")
    return charged.unionByName(queries).groupBy("warehouse_name", "idle", "query_tag").agg(
        F.sum("credits").alias("credits"), F.sum("queries").alias("queries"))


def slowest_queries(query_history: DataFrame, tag: str, as_of: dt.datetime, days: int = 7,
                    top: int = 20) -> DataFrame:
    """The ``top`` slowest queries with ``tag`` over the trailing ``days``.

    Ties on elapsed time go to the smaller query id.  Seconds have 1 decimal,
    gigabytes 2; ``query_start`` is the first 120 characters of the text.
    """
    tagged = query_history.where((F.col("query_tag") == tag)
                                 & since(F.col("start_time"), as_of, days=days))
    top_rows = tagged.orderBy(F.col("total_elapsed_time").desc(), F.col("query_id")).limit(top)
    return top_rows.select(
        "start_time",
        ratio_half_up(F.col("total_elapsed_time"), 1000, 1).alias("seconds"),
        ratio_half_up(F.col("bytes_scanned"), GIB, 2).alias("gb_scanned"),
        "partitions_scanned", "partitions_total",
        F.substring("query_text", 1, 120).alias("query_start"),
    )


LOAD_COLUMNS = ["table_name", "file_name", "status", "row_count", "row_parsed",
                "first_error_message", "last_load_time"]


def failed_loads(load_log: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Loads over the trailing ``days`` whose status is set and is not 'Loaded', newest first."""
    recent = load_log.where(since(F.col("last_load_time"), as_of, days=days)
                            & F.col("status").isNotNull() & (F.col("status") != "Loaded"))
    return recent.dropDuplicates(LOAD_LOG_KEY).select(*LOAD_COLUMNS).orderBy(F.col("last_load_time").desc())


def load_history(load_log: DataFrame, table: str, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """File-by-file load history of one table over the trailing ``hours``, any status."""
    recent = load_log.where((F.col("table_name") == table)
                            & since(F.col("last_load_time"), as_of, hours=hours))
    return recent.dropDuplicates(LOAD_LOG_KEY).select(*LOAD_COLUMNS[1:])


# Budget levels: percent of the monthly quota and the action taken when first reached.
BUDGET_LEVELS = [(75, "NOTIFY"), (100, "SUSPEND"), (110, "SUSPEND_IMMEDIATE")]


def budget_thresholds(metering: DataFrame, warehouse: str, quota: Decimal | int = 30,
                      levels: Sequence[tuple[int, str]] = tuple(BUDGET_LEVELS)) -> DataFrame:
    """When a warehouse's month-to-date credits first reach each level of a monthly quota.

    Per UTC calendar month, credits are summed in start-time order, including
    the current row; ``reached_at`` is the start time of the first row whose
    running sum is at least ``percent / 100 * quota``.  Each month restarts
    from zero, and levels never reached have no row.
    """
    from pyspark.sql import Window

    rows = (metering.where(F.col("warehouse_name") == warehouse).dropDuplicates(METERING_KEY)
            .select(F.trunc(F.to_date("start_time"), "month").alias("month"), "start_time",
                    "credits_used"))
    running = rows.withColumn(
        "to_date", F.sum("credits_used").over(Window.partitionBy("month").orderBy("start_time")))
    firsts = running.groupBy("month").agg(*[
        F.min(F.when(F.col("to_date") >= F.lit(Decimal(quota) * percent / 100), F.col("start_time")))
        .alias(f"at_{percent}")
        for percent, _ in levels
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(percent).cast("int").alias("percent"), F.lit(action).alias("action"),
                 F.col(f"at_{percent}").alias("reached_at"))
        for percent, action in levels
    ])).alias("level")
    return (firsts.select("month", stacked)
            .select("month", "level.percent", "level.action", "level.reached_at")
            .where(F.col("reached_at").isNotNull()))


# Load-log table names and the raw table whose rows carry their file names.
LOG_TABLE_NAMES = {"ORDERS": "raw_orders", "LINEITEM": "raw_lineitem"}


def reconcile_load_log(load_log: DataFrame, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each file loaded by the log against rows that carry its name in the raw tables.

    ``raw_tables`` maps a log table name (such as 'ORDERS') to its raw table.
    One row per table and file on either side; ``matches`` is true only when
    both counts exist and agree.
    """
    logged = (load_log.where(F.col("status") == "Loaded").dropDuplicates(LOAD_LOG_KEY)
              .groupBy("table_name", "file_name")
              .agg(F.sum("row_count").cast("bigint").alias("logged_rows")))
    raw = None
    for name, table in raw_tables.items():
        counts = (table.groupBy(F.col("_source_file").alias("file_name"))
                  .agg(F.count(F.lit(1)).alias("raw_rows"))
                  .select(F.lit(name).alias("table_name"), "file_name", "raw_rows"))
        raw = counts if raw is None else raw.unionByName(counts)
    joined = logged.join(raw, ["table_name", "file_name"], "full_outer")
    return joined.select(
        "table_name", "file_name", "logged_rows", "raw_rows",
        F.coalesce(F.col("logged_rows") == F.col("raw_rows"), F.lit(False)).alias("matches"),
    )

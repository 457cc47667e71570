"""Data tests: each returns the offending rows (or values), so no rows means a pass.

NULL handling follows the usual test conventions: a NULL value passes every
test but ``not_null``; a NULL foreign key has nothing to match and passes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row: ``value, n_records``."""
    return (rows.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return rows.where(F.col(column).isNull())


def check_accepted_values(rows: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match): ``value, n_records``."""
    return (rows.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` value of ``parent``.

    The offending keys are found first, from distinct child keys (combined
    map-side, so a key held by many child rows costs one row per task); the
    child rows are then picked by a semi join.
    """
    child_keys = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_k")).distinct()
    parent_keys = parent.select(F.col(field).alias("_k"))
    bad = child_keys.join(parent_keys, "_k", "left_anti")
    return child.join(bad, child[column] == bad["_k"], "left_semi")


def out_of_range(column: str, low, high) -> Column:
    """Whether ``column`` is below ``low`` or above ``high``."""
    low, high = (Decimal(v) if isinstance(v, str) else v for v in (low, high))
    return (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))


def check_accepted_range(rows: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose ``column`` is below ``low`` or above ``high``; both bounds and NULL pass."""
    return rows.where(out_of_range(column, low, high))


def check_expression(rows: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false; NULL passes."""
    return rows.where(~predicate)


def off_line_total(tolerance="1.00") -> Column:
    """Whether an order's header total and line total differ by strictly more than ``tolerance``."""
    return F.abs(F.col("total_price") - F.col("total_amount")) > F.lit(tolerance).cast("decimal(12,2)")


def check_order_totals(orders_fact: DataFrame, tolerance="1.00") -> DataFrame:
    """Orders whose header total differs from the line total by strictly more than ``tolerance``.

    ``difference`` is header minus lines, signed and exact; a NULL header
    total is not reported.
    """
    return orders_fact.where(off_line_total(tolerance)).select(
        "order_key", "total_price", "total_amount", (F.col("total_price") - F.col("total_amount")).alias("difference"))


def source_freshness(rows: DataFrame, source_name: str, as_of: dt.datetime,
                     warn_after: dt.timedelta, error_after: dt.timedelta,
                     column: str = "_loaded_at") -> DataFrame:
    """Age of the newest ``column`` value against warn and error limits.

    One row: ``source_name, max_loaded_at, age_seconds, status``.  Ages are
    compared exactly, in microseconds, and strictly: an age equal to a limit
    does not exceed it.  An empty source is an error.
    """
    newest = rows.agg(F.max(column).alias("max_loaded_at"))
    age_us = F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("max_loaded_at"))
    warn_us = int(warn_after / dt.timedelta(microseconds=1))
    error_us = int(error_after / dt.timedelta(microseconds=1))
    return newest.select(
        F.lit(source_name).alias("source_name"),
        "max_loaded_at",
        F.floor(age_us / F.lit(1_000_000)).cast("bigint").alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
         .when(age_us > F.lit(error_us), F.lit("error"))
         .when(age_us > F.lit(warn_us), F.lit("warn"))
         .otherwise(F.lit("pass")).alias("status"),
    )


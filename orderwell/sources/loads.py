"""Batch loads of raw tables from Parquet extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.batches import lines_for_orders


def with_load_stamp(rows: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp every row with the load time."""
    return rows.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def bootstrap_history(orders: DataFrame, lines: DataFrame, cutoff: dt.date,
                      loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """History orders (dated before ``cutoff``; undated rows excluded) and their lines, stamped.

    Order rows keep their repeats; each line whose order key matches a
    selected order is taken once.
    """
    history = orders.where(F.col("o_orderdate") < F.lit(cutoff))
    return (with_load_stamp(history, loaded_at),
            with_load_stamp(lines_for_orders(lines, history), loaded_at))

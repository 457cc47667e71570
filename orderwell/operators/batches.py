"""Delivery batches: split orders at a cutoff date and pick the lines of a batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HISTORY, NEXT = "history", "next"

def split_orders(orders: DataFrame, cutoff: dt.date, date_column: str = "o_orderdate") -> DataFrame:
    """Tag each order row with its batch: 'history' before ``cutoff``, 'next' from it.

    Rows without a date belong to neither batch and are left out.
    """
    d = F.col(date_column)
    return (orders.where(d.isNotNull())
            .withColumn("batch", F.when(d < F.lit(cutoff), F.lit(HISTORY)).otherwise(F.lit(NEXT))))


def lines_for_orders(lines: DataFrame, orders: DataFrame, order_key: str = "o_orderkey",
                     line_key: str = "l_orderkey") -> DataFrame:
    """Lines whose order key belongs to ``orders``, each line once however often its order repeats.

    This is a semi join on the distinct order keys.  Each task holds its share of the keys in a hash
    table and lets the lines pass by, so whole lines with their comments are never sorted.
    """
    keys = orders.select(F.col(order_key).alias("_batch_key")).where(F.col("_batch_key").isNotNull()).distinct()
    return lines.join(keys.hint("shuffle_hash"), lines[line_key] == keys["_batch_key"], "left_semi")

"""Redelivered raw rows: orders that arrived more than once, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order fields compared between deliveries.
WATCHED_ORDER_FIELDS = ["o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]


def order_redeliveries(raw_orders: DataFrame) -> DataFrame:
    """Orders with more than one distinct delivered row.

    One row per such order: ``versions`` (distinct delivered rows, exact
    repeats once), ``first_loaded_at``, ``last_loaded_at`` and one boolean
    per watched field telling whether it took more than one value (NULL
    counts as a value).
    """
    distinct = raw_orders.dropDuplicates()
    # Values differ if the least isn't the greatest, or if some but not all are NULL; unlike
    # distinct counts, this is one aggregate without a copy of each row per field.
    changed = [
        (F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))))
        .alias(f"{c[2:]}_changed")
        for c in WATCHED_ORDER_FIELDS
    ]
    return (distinct.groupBy(F.col("o_orderkey").alias("order_key"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("_loaded_at").alias("first_loaded_at"),
                 F.max("_loaded_at").alias("last_loaded_at"),
                 *changed)
            .where(F.col("versions") > 1))

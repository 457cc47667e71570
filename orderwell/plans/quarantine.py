"""Set aside what breaks a data test, so that all models can be built from the rest.

A customer without a region takes its orders along, and an order takes all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions import latest_rows, line_amounts
from orderwell.operators.checks import off_line_total, out_of_range
from orderwell.plans.data_tests import DISCOUNT_RANGE, ORDER_TOTAL_TOLERANCE
from orderwell.session import remove_own_dir
from orderwell.sources import catalog

KEYS = {"raw_orders": ["o_orderkey"], "raw_lineitem": ["l_orderkey", "l_linenumber"], "customer_feed": ["c_custkey"]}
#: The column by which rows of each table are set aside, and as part of what.
ENTITY = {"raw_orders": ("order", "o_orderkey"), "raw_lineitem": ("order", "l_orderkey"), "customer_feed": ("customer", "c_custkey")}


def failing_customers(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """(entity_key, reason) of customers whose nation or region is unknown."""
    placed = nations.join(regions.where("r_name is not null"), F.col("n_regionkey") == F.col("r_regionkey"), "left_semi")
    return customers.join(placed, F.col("c_nationkey") == F.col("n_nationkey"), "left_anti").select(
        F.col("c_custkey").alias("entity_key"), F.lit("region_missing").alias("reason"))


def failing_orders(orders: DataFrame, lines: DataFrame, customers: DataFrame, set_aside: DataFrame) -> DataFrame:
    """(entity_key, reason) of orders that break a test, with a row for each reason.

    ``set_aside`` holds the keys of customers that are set aside.  Lines count for their order even if it never arrived.
    """
    # Customers are looked up once each, however many orders they have.
    buyers = orders.select("o_custkey").where("o_custkey is not null").distinct()
    known = customers.select(F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("known"))
    out = set_aside.select(F.col("entity_key").alias("o_custkey"), F.lit(True).alias("out"))
    bad = buyers.join(known, "o_custkey", "left").join(out, "o_custkey", "left").where("known is null or out").select(
        "o_custkey", F.when(F.col("known").isNull(), "customer_unknown").otherwise("customer_quarantined").alias("reason"))
    by_customer = orders.join(bad, "o_custkey").select(F.col("o_orderkey").alias("entity_key"), "reason")

    amounts = line_amounts(F.col("l_extendedprice"), F.col("l_discount"), F.col("l_tax"))
    totals = lines.groupBy(F.col("l_orderkey").alias("entity_key")).agg(
        F.bool_or(out_of_range("l_discount", *DISCOUNT_RANGE)).alias("discount"),
        F.bool_or(amounts["net_amount"] < 0).alias("negative"), F.sum(amounts["total_amount"]).alias("total_amount"))
    headers = orders.select(F.col("o_orderkey").alias("entity_key"), F.col("o_totalprice").alias("total_price"),
                            F.col("o_custkey").isNull().alias("nobody"))
    reasons = F.array_compact(F.array(
        F.when(F.col("nobody"), "customer_missing"), F.when(F.col("discount"), "discount_out_of_range"),
        F.when(F.col("negative"), "negative_net_amount"), F.when(off_line_total(ORDER_TOTAL_TOLERANCE), "totals_differ")))
    return by_customer.unionByName(headers.join(totals, "entity_key", "full").select("entity_key", F.explode(reasons).alias("reason")))


def quarantine(spark: SparkSession, raw: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Part current orders, lines and customers into those that pass all data tests and those that don't.

    Each raw table's passing rows are stored in ``namespace`` under the table's own name, and the
    others as ``<name>_set_aside``.  Returns (entity, entity_key, reason), stored as ``reasons``.
    """
    # Each is read four times or more, so the current rows are picked once and put aside.
    aside = {name: catalog.write_aside(latest_rows(raw[name], keys, what=name), f"current-{name}")[0] for name, keys in KEYS.items()}
    current = {name: spark.read.parquet(path) for name, path in aside.items()}
    customers = failing_customers(current["customer_feed"], raw["geo_nations"], raw["geo_regions"])
    customers = catalog.publish(customers.select(F.lit("customer").alias("entity"), "entity_key", "reason"), namespace, "customer_reasons")
    orders = failing_orders(current["raw_orders"], current["raw_lineitem"], current["customer_feed"], customers)
    reasons = catalog.publish(customers.unionByName(orders.select(F.lit("order").alias("entity"), "entity_key", "reason")), namespace, "reasons")
    for name, (entity, key) in ENTITY.items():
        listed = reasons.where(F.col("entity") == entity).select(F.col("entity_key").alias(key)).distinct()
        catalog.publish(current[name].join(listed, key, "left_anti"), namespace, name)
        catalog.publish(current[name].join(listed, key, "left_semi"), namespace, f"{name}_set_aside")
        remove_own_dir(spark, aside[name])
    return reasons

"""Relations that must hold between the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.plans import marts
from orderwell.sources.tables import read_table


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_net_revenue_is_the_same_at_every_grain(spark, sf001):
    items = jobs.build_order_items_fact(spark, sf001)
    orders = jobs.build_orders_fact(spark, sf001)
    assert total(items, "net_amount") == total(orders, "net_amount")
    dim = jobs.build_customer_dimension(spark, sf001)
    revenue = marts.monthly_revenue(orders, dim)
    joined = orders.join(dim.select("customer_key"), "customer_key")
    assert total(revenue, "net_revenue") == total(joined, "net_amount")
    assert total(revenue, "order_count") == joined.count()


def test_net_amount_equals_price_times_one_minus_discount(spark, sf001):
    items = jobs.build_order_items_fact(spark, sf001)
    lines = read_table(spark, sf001, "raw_lineitem")
    assert items.count() == items.select("order_item_key").distinct().count()
    assert items.where(F.col("net_amount") != F.col("gross_amount") * (1 - (F.col("discount_amount") / F.col("gross_amount")))).where("gross_amount <> 0").count() == 0
    assert lines.count() >= items.count()


def test_a_rebuild_replaces_the_stored_tables(spark, tiny, scratch):
    first = jobs.build_monthly_revenue(spark, tiny, warehouse=scratch)
    rows = sorted(tuple(r) for r in first.collect())
    again = jobs.build_monthly_revenue(spark, tiny, warehouse=scratch)
    assert sorted(tuple(r) for r in again.collect()) == rows
    stored = spark.read.parquet(f"{scratch}/fct_order_items")
    assert stored.count() == stored.select("order_item_key").distinct().count()

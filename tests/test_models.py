"""Staging models and marts against their reference statements."""

from __future__ import annotations

import pytest

from orderwell import jobs

CASES = [
    (jobs.stage_orders, "staged_orders"),
    (jobs.stage_line_items, "staged_line_items"),
    (jobs.stage_customers, "staged_customers"),
    (jobs.stage_nations, "staged_nations"),
    (jobs.stage_regions, "staged_regions"),
    (jobs.stage_parts, "staged_parts"),
    (jobs.stage_suppliers, "staged_suppliers"),
    (jobs.build_staging_models, "staging_view_counts"),
    (jobs.enrich_order_items, "enriched_order_items"),
    (jobs.build_order_items_fact, "enriched_order_items"),
    (jobs.build_orders_fact, "orders_fact"),
    (jobs.build_customer_dimension, "customer_dimension"),
    (jobs.build_parts_dimension, "parts_dimension"),
    (jobs.build_monthly_revenue, "monthly_revenue"),
    (jobs.monthly_revenue, "monthly_revenue"),
]


ADDED = [
    (jobs.late_delivery_rate_by_ship_mode, "late_delivery_rates"),
    (jobs.supplier_monthly_revenue, "supplier_month_revenue"),
    (jobs.order_redeliveries, "redelivered_orders"),
]


def test_staging_views_show_new_raw_rows(spark, sf001, scratch):
    from orderwell.plans.staging import STAGING_SOURCES

    for table in STAGING_SOURCES.values():
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    names = jobs.publish_staging_views(spark, scratch)
    assert len(names) == 7
    before = spark.table("stg_orders").count()
    spark.read.parquet(f"{scratch}/raw_orders.parquet").limit(3).write.mode("append") \
        .parquet(f"{scratch}/raw_orders.parquet")
    assert spark.table("stg_orders").count() == before + 3
    assert spark.table("stg_customers").columns == ["customer_key", "customer_name", "customer_address",
                                                    "nation_key", "phone_number", "account_balance",
                                                    "market_segment"]

"""The model graph runner: every node reported, dependants of failed tests skipped."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderwell import jobs
from orderwell.plans import data_tests, marts, snapshots
from orderwell.schemas import RAW_LINEITEM, RAW_ORDERS
from orderwell.sources.tables import read_table


def made_up(spark, day: int, wrong_total: bool = False):
    """Clean made-up deliveries up to a day: an order with one line each day, all of customer 1."""
    stamps = [dt.datetime(2026, 1, d, 2) for d in range(1, day + 1)]
    orders = [(k, 1, "O", Decimal("99.99" if wrong_total else "10.50"), dt.date(2025, k, 1), "1-URGENT", "c", 0, "made up", t, "o")
              for k, t in enumerate(stamps, 1)]
    lines = [(k, 5, 3, 1, Decimal(1), Decimal("10.00"), Decimal(0), Decimal("0.05"), "N", "O", None, None, None, None, "AIR", "made up", t, "l")
             for k, t in enumerate(stamps, 1)]
    feed = [(1, "A", "x st", 2, "111", Decimal(5), "BUILDING", stamps[0])]
    return {"raw_orders": spark.createDataFrame(orders, RAW_ORDERS), "raw_lineitem": spark.createDataFrame(lines, RAW_LINEITEM),
            "customer_feed": spark.createDataFrame(feed, "c_custkey long, c_name string, c_address string, c_nationkey int, c_phone string, "
                                                         "c_acctbal decimal(12,2), c_mktsegment string, _loaded_at timestamp")}


def geography(spark, root):
    return {name: read_table(spark, root, name) for name in ("geo_nations", "geo_regions", "part_catalog", "supplier_list")}


def test_published_marts_hold_what_the_jobs_return(spark, tiny):
    listed = {(r.namespace, r.table_name): (r.row_count, r.column_count) for r in jobs.publish_marts(spark, tiny).collect()}
    assert listed["marts", "agg_monthly_revenue"] == (jobs.monthly_revenue(spark, tiny).count(), 6)
    assert listed["marts", "fct_order_items"] == (jobs.enrich_order_items(spark, tiny).count(), len(marts.ORDER_ITEM_COLUMNS))
    assert listed["snapshots", "snap_customers"][0] == snapshots.history_of_deliveries(read_table(spark, tiny, "customer_feed")).count()
    assert len(listed) == 6


def test_build_all_models_reports_every_node(spark, tiny):
    report = {r.node: r for r in jobs.build_all_models(spark, tiny).collect()}
    models = ["stg_orders", "stg_line_items", "stg_customers", "stg_nations", "stg_regions", "stg_parts",
              "stg_suppliers", "fct_order_items", "fct_orders", "dim_customers", "dim_parts",
              "agg_monthly_revenue", "snap_customers"]
    assert set(models) | {t.name for t in data_tests.DATA_TESTS} == set(report)
    assert report["stg_parts"].status == "success" and report["dim_parts"].status == "success"
    assert report["snap_customers"].status == "success"
    if report["unique_stg_orders_order_key"].status == "fail":
        # Repeated raw orders fail the staged key test, which stops everything built on it.
        for node in ("fct_order_items", "fct_orders", "dim_customers", "agg_monthly_revenue"):
            assert report[node].status == "skipped"
    positions = sorted(r.position for r in report.values())
    assert positions == list(range(len(report)))

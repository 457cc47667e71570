"""Ready-to-run jobs over a folder of stored input tables.

Each job takes a session and the folder that holds the input tables (one
Parquet dataset per table, named as in :mod:`orderwell.sources.tables`) and
returns the job's result as a DataFrame.  Jobs that store tables take an
optional ``warehouse`` folder, whose tables each build replaces; without one
they store into a new folder below the session's work folder
(:func:`orderwell.session.work_root`).  They return the stored rows.

Report jobs take their clock as an argument; the default is the fixed
reporting time ``REPORT_AS_OF`` so that a rerun over the same tables gives the
same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import batches, checks, updates
from orderwell.plans import data_tests, deliveries, marts, monitoring, quarantine, refresh, run_reports, snapshots, staging
from orderwell.session import fresh_dir
from orderwell.sources import landing as landing_files
from orderwell.sources import catalog, loads, run_results, sinks
from orderwell.sources.sinks import write_table
from orderwell.sources.tables import read_table, table_path

UTC = dt.timezone.utc
REPORT_AS_OF = dt.datetime(2026, 7, 2, 0, 0, tzinfo=UTC)
FRESHNESS_AS_OF = dt.datetime(2026, 7, 2, 3, 0, tzinfo=UTC)
BATCH_CUTOFF = dt.date(2026, 6, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stored_path(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """Where a job stores the table ``name``.

    With a ``warehouse`` folder the table lives at ``warehouse/name`` and each
    build replaces it.  Without one, each call stores into a new folder below
    the work root, so DataFrames returned by earlier calls stay readable.
    """
    return f"{warehouse.rstrip('/')}/{name}" if warehouse else fresh_dir(spark, name)


# ---------------------------------------------------------------- staging

def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders renamed, status decoded, load stamp kept; one row per raw row."""
    return staging.stage_orders(_t(spark, root, "raw_orders"))


def stage_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines renamed with the hashed line key; one row per raw row."""
    return staging.stage_line_items(_t(spark, root, "raw_lineitem"))


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current row from the feed, renamed."""
    return staging.stage_customers(_t(spark, root, "customer_feed"))


def stage_nations(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_nations(_t(spark, root, "geo_nations"))


def stage_regions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_regions(_t(spark, root, "geo_regions"))


def stage_parts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_parts(_t(spark, root, "part_catalog"))


def stage_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_suppliers(_t(spark, root, "supplier_list"))


def publish_staging_views(spark: SparkSession, root: str) -> list[str]:
    """Publish the seven staging models as named views over the raw tables below ``root``.

    The views are SQL over the tables' folders, so rows added to the raw
    tables show the next time a view is queried.
    """
    paths = {table: table_path(root, table) for table in staging.STAGING_SOURCES.values()}
    return staging.publish_staging_views(spark, paths)


def build_staging_models(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staging views and report each view's row count."""
    names = publish_staging_views(spark, root)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in names]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------- marts

def enrich_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with their current order's fields, five amounts and the late flag."""
    return marts.order_items_enriched(_t(spark, root, "raw_lineitem"), _t(spark, root, "raw_orders"))


def _stored_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    items = marts.order_items_enriched(_t(spark, root, "raw_lineitem"), _t(spark, root, "raw_orders"))
    return write_table(items, stored_path(spark, warehouse, "fct_order_items"))


def build_order_items_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Full build of the line fact, written as a stored table."""
    return _stored_fact(spark, root, warehouse)


def _orders_fact(spark: SparkSession, root: str) -> DataFrame:
    """The order fact as one lazy plan from the raw tables."""
    orders = marts.current_order_rows(_t(spark, root, "raw_orders"))
    return marts.orders_fact(marts.enrich_lines(marts.current_line_rows(_t(spark, root, "raw_lineitem")), orders), orders)


def _stored_orders_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    items = _stored_fact(spark, root, warehouse)
    orders = marts.current_order_rows(_t(spark, root, "raw_orders"))
    return write_table(marts.orders_fact(items, orders), stored_path(spark, warehouse, "fct_orders"))


def build_orders_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Order fact (headers with line totals), written as a stored table."""
    return _stored_orders_fact(spark, root, warehouse)


def _customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_dimension(
        staging.stage_customers(_t(spark, root, "customer_feed")),
        staging.stage_nations(_t(spark, root, "geo_nations")),
        staging.stage_regions(_t(spark, root, "geo_regions")),
        marts.current_order_rows(_t(spark, root, "raw_orders")),
    )


def build_customer_dimension(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Customer dimension, written as a stored table."""
    return write_table(_customer_dimension(spark, root), stored_path(spark, warehouse, "dim_customers"))


def build_parts_dimension(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Part dimension, written as a stored table."""
    dim = marts.parts_dimension(_t(spark, root, "part_catalog"))
    return write_table(dim, stored_path(spark, warehouse, "dim_parts"))


def build_monthly_revenue(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly revenue by region and segment, built from the stored order fact and dimension."""
    fct_orders = _stored_orders_fact(spark, root, warehouse)
    dim = write_table(_customer_dimension(spark, root), stored_path(spark, warehouse, "dim_customers"))
    return write_table(marts.monthly_revenue(fct_orders, dim), stored_path(spark, warehouse, "agg_monthly_revenue"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as one lazy plan from the raw tables, with no writes."""
    tables = {name: _t(spark, root, name) for name in
              ("raw_orders", "raw_lineitem", "customer_feed", "part_catalog", "geo_nations", "geo_regions")}
    return marts.build_marts(tables)["agg_monthly_revenue"]


# ---------------------------------------------------------------- data tests

def _staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "stg_orders": staging.stage_orders(_t(spark, root, "raw_orders")),
        "stg_line_items": staging.stage_line_items(_t(spark, root, "raw_lineitem")),
        "stg_customers": staging.stage_customers(_t(spark, root, "customer_feed")),
    }


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once in staged orders, lines and customers."""
    staged = _staged(spark, root)
    uses = [("stg_orders", "order_key"), ("stg_line_items", "order_item_key"),
            ("stg_customers", "customer_key")]
    parts = [checks.check_unique(staged[model], column).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.col("value").cast("string").alias("value"), "n_records") for model, column in uses]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged order rows without a customer key."""
    return checks.check_not_null(_staged(spark, root)["stg_orders"], "customer_key")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Decoded order statuses outside the accepted list, with their row counts."""
    return checks.check_accepted_values(_staged(spark, root)["stg_orders"], "order_status",
                                        data_tests.ACCEPTED_ORDER_STATUSES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose customer key matches no staged customer."""
    staged = _staged(spark, root)
    return checks.check_relationships(staged["stg_orders"], "customer_key",
                                      staged["stg_customers"], "customer_key")


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines whose discount rate lies outside 0 to 0.10."""
    return checks.check_accepted_range(_staged(spark, root)["stg_line_items"], "discount_rate",
                                       *data_tests.DISCOUNT_RANGE)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Line fact rows with a negative net amount."""
    return checks.check_expression(enrich_order_items(spark, root), F.col("net_amount") >= 0)


def check_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header total differs from their line total by more than 1.00."""
    return checks.check_order_totals(_orders_fact(spark, root), data_tests.ORDER_TOTAL_TOLERANCE)


FRESHNESS_WARN = dt.timedelta(hours=24)
FRESHNESS_ERROR = dt.timedelta(hours=48)


def check_source_freshness(spark: SparkSession, root: str,
                           as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest load stamp of raw orders and lines against 24 h / 48 h limits."""
    return checks.source_freshness(
        _t(spark, root, "raw_orders"), "orders", as_of, FRESHNESS_WARN, FRESHNESS_ERROR,
    ).unionByName(checks.source_freshness(
        _t(spark, root, "raw_lineitem"), "lineitem", as_of, FRESHNESS_WARN, FRESHNESS_ERROR,
    ))


def run_data_tests(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Build the tested models, test each right after it is built, and report all twenty tests.

    A model is published to ``namespace`` unless a test of something it is built from failed.
    """
    raw = {name: _t(spark, root, name) for name in ("raw_orders", "raw_lineitem", "customer_feed", "geo_nations", "geo_regions")}
    return refresh.report_tests(spark, raw, namespace or catalog.new_name("tested"))


# ---------------------------------------------------------------- operational reports

TRANSFORM_WAREHOUSE = "TRANSFORM_WH"
MODEL_QUERY_TAG = "warehouse_models"
MONTHLY_QUOTA = 30


def credits_by_warehouse(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Credits per warehouse over the last 30 days, highest first."""
    return monitoring.credits_by_warehouse(_t(spark, root, "warehouse_metering"), as_of)


def credits_by_day(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Daily credits of the transform warehouse over the last 30 days."""
    return monitoring.credits_by_day(_t(spark, root, "warehouse_metering"), TRANSFORM_WAREHOUSE, as_of)


def slowest_tagged_queries(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The 20 slowest model-build queries of the last 7 days."""
    return monitoring.slowest_queries(_t(spark, root, "query_history"), MODEL_QUERY_TAG, as_of)


def failed_loads(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """File loads of the last 7 days that did not fully succeed, newest first."""
    return monitoring.failed_loads(_t(spark, root, "copy_history"), as_of)


def table_load_history(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """File-by-file load history of the raw orders table over the last 24 hours."""
    return monitoring.load_history(_t(spark, root, "copy_history"), "ORDERS", as_of)


def budget_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """When the transform warehouse first reaches 75%, 100% and 110% of its monthly quota."""
    return monitoring.budget_thresholds(_t(spark, root, "warehouse_metering"), TRANSFORM_WAREHOUSE,
                                        MONTHLY_QUOTA)


def reconcile_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows the load log says each file loaded against raw rows carrying that file name."""
    raw = {log_name: _t(spark, root, table) for log_name, table in monitoring.LOG_TABLE_NAMES.items()}
    return monitoring.reconcile_load_log(_t(spark, root, "copy_history"), raw)


def read_run_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per executed node of every readable run-result document."""
    return run_results.read_run_results(_t(spark, root, "run_results"))


def unreadable_run_documents(spark: SparkSession, root: str) -> DataFrame:
    """Run ids whose uploaded document is not valid JSON."""
    return run_results.unreadable_runs(_t(spark, root, "run_results"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: node count, problem count and whether the run failed."""
    return run_reports.run_summary(read_run_results(spark, root))


def run_problems(spark: SparkSession, root: str) -> DataFrame:
    """Every node that did not succeed, with upper-case status and the start of its message."""
    return run_reports.run_problems(read_run_results(spark, root))


def slowest_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The five slowest nodes of each run."""
    return run_reports.slowest_nodes(read_run_results(spark, root))


def credits_by_query_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse's metered credits by the query tags that used it, and what idle hours cost."""
    return monitoring.credits_by_query_tag(_t(spark, root, "warehouse_metering"), _t(spark, root, "query_history"))


def node_failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each time a model or test broke in production, and when it recovered."""
    runs = _t(spark, root, "run_results").where("target_name = 'prod'")
    return run_reports.failure_episodes(run_results.read_run_results(runs), runs)


# ---------------------------------------------------------------- batches and raw tables

def _extract(df: DataFrame) -> DataFrame:
    """A raw table without its audit columns, as the source system delivers it."""
    return df.drop("_loaded_at", "_source_file")


def split_orders_at_cutoff(spark: SparkSession, root: str, cutoff: dt.date = BATCH_CUTOFF) -> DataFrame:
    """Raw orders tagged 'history' (before the cutoff) or 'next'; undated rows left out."""
    return batches.split_orders(_t(spark, root, "raw_orders"), cutoff)


def lines_of_order_batch(spark: SparkSession, root: str, cutoff: dt.date = BATCH_CUTOFF) -> DataFrame:
    """Raw lines whose order is in the batch of orders dated on or after the cutoff."""
    orders = _t(spark, root, "raw_orders")
    batch = orders.where(F.col("o_orderdate") >= F.lit(cutoff))
    return batches.lines_for_orders(_t(spark, root, "raw_lineitem"), batch)


def export_landing_batch(spark: SparkSession, root: str, cutoff: dt.date = BATCH_CUTOFF,
                         landing: str | None = None) -> DataFrame:
    """Export the history and next batches of orders and lines as gzip CSV landing files."""
    landing = landing or fresh_dir(spark, "landing")
    return landing_files.export_batches(_extract(_t(spark, root, "raw_orders")),
                                        _extract(_t(spark, root, "raw_lineitem")), landing, cutoff)


def ensure_raw_tables(spark: SparkSession, root: str, orders_path: str | None = None,
                      lines_path: str | None = None) -> DataFrame:
    """Create empty raw orders and lines tables unless they exist; returns the orders table."""
    orders_path = orders_path or fresh_dir(spark, "raw_orders")
    lines_path = lines_path or fresh_dir(spark, "raw_lineitem")
    sinks.ensure_table(spark, _t(spark, root, "raw_lineitem"), lines_path)
    return sinks.ensure_table(spark, _t(spark, root, "raw_orders"), orders_path)


BOOTSTRAP_LOADED_AT = dt.datetime(2026, 6, 1, 2, 0, tzinfo=UTC)


def bootstrap_history(spark: SparkSession, root: str, cutoff: dt.date = BATCH_CUTOFF,
                      loaded_at: dt.datetime = BOOTSTRAP_LOADED_AT, warehouse: str | None = None) -> DataFrame:
    """Load history orders before the cutoff, and their lines, under one load stamp."""
    orders, lines = loads.bootstrap_history(_extract(_t(spark, root, "raw_orders")),
                                            _extract(_t(spark, root, "raw_lineitem")), cutoff, loaded_at)
    sinks.write_table(lines, stored_path(spark, warehouse, "history/raw_lineitem"))
    return sinks.write_table(orders, stored_path(spark, warehouse, "history/raw_orders"))


def replace_reference_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the customer, part, supplier, nation and region tables with full copies."""
    target = target or fresh_dir(spark, "reference")
    customers = staging.current_customers(_t(spark, root, "customer_feed")).drop("_loaded_at")
    for name, source in (("part", "part_catalog"), ("supplier", "supplier_list"),
                         ("nation", "geo_nations"), ("region", "geo_regions")):
        sinks.replace_table(_t(spark, root, source), f"{target}/{name}")
    return sinks.replace_table(customers, f"{target}/customer")


def update_rows_where(spark: SparkSession, root: str, customer_key: int = 1,
                      segment: str = "AUTOMOBILE", table: str | None = None) -> DataFrame:
    """Move one customer to another segment in the stored customer table."""
    table = table or catalog.new_name("customer")
    stored = catalog.store(staging.current_customers(_t(spark, root, "customer_feed")).drop("_loaded_at"), table)
    return catalog.store(updates.update_where(stored, F.col("c_custkey") == customer_key, {"c_mktsegment": segment}), table)


# ---------------------------------------------------------------- whole builds

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in staging.STAGING_SOURCES.values()}


def build_all_models(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_AS_OF,
                     namespace: str | None = None) -> DataFrame:
    """Build and test every staging model, mart and the customer snapshot; report each node."""
    paths = {name: table_path(root, name) for name in staging.STAGING_SOURCES.values()}
    return refresh.build_all_models(spark, _raw_tables(spark, root), namespace or catalog.new_name("models"), as_of, paths)


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five marts and the customer history by name, and list what was published."""
    return refresh.publish_marts(spark, _raw_tables(spark, root))


def quarantine_failing_orders(spark: SparkSession, root: str, namespace: str | None = None) -> DataFrame:
    """Set aside customers and orders that break a data test, and list them with their reasons."""
    return quarantine.quarantine(spark, _raw_tables(spark, root), namespace or catalog.new_name("quarantine"))


# ---------------------------------------------------------------- further reports

def customer_segment_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by customers' segments at order time, next to that by their current ones."""
    feed = _t(spark, root, "customer_feed")
    return marts.segment_restatement(_orders_fact(spark, root), staging.stage_customers(feed), snapshots.history_of_deliveries(feed))


def late_delivery_rate_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    """Share of late-delivered fact lines per order month and ship mode."""
    return marts.late_delivery_rate(enrich_order_items(spark, root))


def supplier_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per supplier and order month, with the supplier's share of the month."""
    return marts.supplier_monthly_revenue(enrich_order_items(spark, root))


def order_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered more than once, with the fields that changed between deliveries."""
    return deliveries.order_redeliveries(_t(spark, root, "raw_orders"))

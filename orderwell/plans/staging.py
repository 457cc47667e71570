"""Staging models: one per raw table, renaming columns and decoding codes.

Staging never deduplicates raw facts: repeats and redeliveries stay, so the
data tests can see them.  Customers are the exception: the feed is a series of
deliveries, and the staged table is each customer's current row.

Each model is a list of Spark SQL select expressions, used both by the
DataFrame functions below and by the published views, which are SQL text over
the raw tables' folders so that they list the folders afresh on every query
and show newly loaded rows without being republished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.functions.columns import ORDER_STATUS_NAMES
from orderwell.functions.keys import NULL_PART
from orderwell.functions.rows import latest_rows, latest_rows_sql
from orderwell.schemas import CUSTOMER_FIELDS


def _renames(pairs) -> list[str]:
    return [f"`{src}` AS `{dst}`" for src, dst in pairs]


STATUS_DECODE = ("CASE o_orderstatus "
                 + " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in ORDER_STATUS_NAMES.items())
                 + " END")

ORDER_SELECT = [
    "o_orderkey AS order_key", "o_custkey AS customer_key", "o_orderstatus AS order_status_code",
    f"{STATUS_DECODE} AS order_status", "o_totalprice AS total_price", "o_orderdate AS order_date",
    "o_orderpriority AS order_priority", "o_clerk AS clerk_name", "o_shippriority AS ship_priority",
    "_loaded_at",
]

LINE_RENAMES = [
    ("l_orderkey", "order_key"), ("l_linenumber", "line_number"), ("l_partkey", "part_key"),
    ("l_suppkey", "supplier_key"), ("l_quantity", "quantity"), ("l_extendedprice", "extended_price"),
    ("l_discount", "discount_rate"), ("l_tax", "tax_rate"), ("l_returnflag", "return_flag"),
    ("l_linestatus", "line_status"), ("l_shipdate", "ship_date"), ("l_commitdate", "commit_date"),
    ("l_receiptdate", "receipt_date"), ("l_shipmode", "ship_mode"),
]
LINE_KEY = ("md5(concat_ws('-', "
            + ", ".join(f"coalesce(cast({c} AS string), '{NULL_PART}')" for c in ("l_orderkey", "l_linenumber"))
            + ")) AS order_item_key")
LINE_SELECT = [LINE_KEY, *_renames(LINE_RENAMES), "_loaded_at"]

CUSTOMER_RENAMES = [
    ("c_custkey", "customer_key"), ("c_name", "customer_name"), ("c_address", "customer_address"),
    ("c_nationkey", "nation_key"), ("c_phone", "phone_number"), ("c_acctbal", "account_balance"),
    ("c_mktsegment", "market_segment"),
]
CUSTOMER_SELECT = _renames(CUSTOMER_RENAMES)
CUSTOMER_FEED_COLUMNS = [*CUSTOMER_FIELDS.fieldNames(), "_loaded_at"]

NATION_SELECT = _renames([("n_nationkey", "nation_key"), ("n_name", "nation_name"), ("n_regionkey", "region_key")])
REGION_SELECT = _renames([("r_regionkey", "region_key"), ("r_name", "region_name")])
PART_RENAMES = [
    ("p_partkey", "part_key"), ("p_name", "part_name"), ("p_mfgr", "manufacturer"),
    ("p_brand", "brand"), ("p_type", "part_type"), ("p_size", "part_size"),
    ("p_container", "container"), ("p_retailprice", "retail_price"),
]
PART_SELECT = _renames(PART_RENAMES)
SUPPLIER_SELECT = _renames([("s_suppkey", "supplier_key"), ("s_name", "supplier_name"),
                            ("s_nationkey", "nation_key"), ("s_acctbal", "account_balance")])


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per raw order row, renamed, with the decoded status and the load stamp.

    The status decode is exact and case-sensitive; unknown codes give NULL.
    """
    return raw_orders.selectExpr(*ORDER_SELECT)


def stage_line_items(raw_lineitem: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """One row per raw line row, renamed, with the hashed line key and the load stamp.

    ``extra`` maps further raw columns to names to carry after the load stamp.
    """
    return raw_lineitem.selectExpr(*LINE_SELECT, *_renames((extra or {}).items()))


def current_customers(customer_feed: DataFrame) -> DataFrame:
    """Each customer's row from the latest delivery that holds it, feed columns kept."""
    return latest_rows(customer_feed, ["c_custkey"], what="customer row")


def rename_customers(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(*CUSTOMER_SELECT)


def stage_customers(customer_feed: DataFrame) -> DataFrame:
    """One row per customer: its current row, renamed; values kept as delivered."""
    return rename_customers(current_customers(customer_feed))


def stage_nations(geo_nations: DataFrame) -> DataFrame:
    return geo_nations.selectExpr(*NATION_SELECT)


def stage_regions(geo_regions: DataFrame) -> DataFrame:
    return geo_regions.selectExpr(*REGION_SELECT)


def stage_parts(part_catalog: DataFrame) -> DataFrame:
    return part_catalog.selectExpr(*PART_SELECT)


def stage_suppliers(supplier_list: DataFrame) -> DataFrame:
    return supplier_list.selectExpr(*SUPPLIER_SELECT)


def staging_view_sql(view: str, source: str) -> str:
    """Spark SQL text of a staging view over ``source`` (a table name or ``parquet.`path```)."""
    if view == "stg_customers":
        current = latest_rows_sql(source, CUSTOMER_FEED_COLUMNS, ["c_custkey"], what="customer row")
        return f"SELECT {', '.join(CUSTOMER_SELECT)} FROM ({current})"
    select = {
        "stg_orders": ORDER_SELECT, "stg_line_items": LINE_SELECT, "stg_nations": NATION_SELECT,
        "stg_regions": REGION_SELECT, "stg_parts": PART_SELECT, "stg_suppliers": SUPPLIER_SELECT,
    }[view]
    return f"SELECT {', '.join(select)} FROM {source}"


# Staging views and the raw table each reads.
STAGING_SOURCES = {
    "stg_orders": "raw_orders", "stg_line_items": "raw_lineitem", "stg_customers": "customer_feed",
    "stg_nations": "geo_nations", "stg_regions": "geo_regions", "stg_parts": "part_catalog",
    "stg_suppliers": "supplier_list",
}


def publish_staging_view(spark: SparkSession, view: str, path: str) -> None:
    """Publish one staging view as SQL over its raw table's folder; republishing replaces it."""
    source = "parquet.`" + path.replace("`", "``") + "`"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {staging_view_sql(view, source)}")


def publish_staging_views(spark: SparkSession, table_paths: dict[str, str]) -> list[str]:
    """Publish the seven staging views as SQL over the raw tables' folders.

    ``table_paths`` maps each raw table name to its Parquet folder.
    Republishing replaces a view of the same name.
    """
    for view, table in STAGING_SOURCES.items():
        publish_staging_view(spark, view, table_paths[table])
    return list(STAGING_SOURCES)

"""Scans of the stored input tables.

Every table is one Parquet dataset below a root folder.  Scans are lazy, so
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_orders", "raw_lineitem", "customer_feed", "part_catalog", "supplier_list",
    "geo_nations", "geo_regions",
)
LOG_TABLES = ("warehouse_metering", "query_history", "copy_history", "run_results")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table by name.

    Instants are stored in UTC and every day, month and window of the jobs is
    a UTC one, so the session's time zone is pinned to UTC first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))

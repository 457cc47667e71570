"""Marts: the enriched line view, the order and line facts, the dimensions and revenue.

Shuffle layout: the current row per line key and per order key are grouped
aggregates that combine repeats map-side; the join of lines to orders
shuffles both on the order key, and the per-order totals reuse that
partitioning.  Customer-level work aggregates before it joins, so a customer
with a large share of all orders never lands whole in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions import late_delivery, latest_rows, line_amounts
from orderwell.functions.keys import surrogate_key
from orderwell.plans.staging import (
    LINE_RENAMES, current_customers, rename_customers, stage_line_items, stage_nations,
    stage_orders, stage_parts, stage_regions,
)

ORDER_ITEM_COLUMNS = [
    "order_item_key", "order_key", "line_number", "customer_key", "part_key", "supplier_key",
    "order_date", "order_status", "ship_date", "commit_date", "receipt_date", "ship_mode",
    "return_flag", "quantity", "gross_amount", "discount_amount", "net_amount", "tax_amount",
    "total_amount", "is_late_delivery", "_loaded_at",
]

# Raw line columns an enriched line needs; the rest only take part in the repeat check.
LINE_CARRY = [
    "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
    "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate",
    "l_receiptdate", "l_shipmode", "_loaded_at",
]
ORDER_CARRY = [
    "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
    "o_orderpriority", "o_clerk", "o_shippriority", "_loaded_at",
]

# Joined columns that an enriched line doesn't carry on.
UNUSED_IN_FACT = ("_order_key", "line_status")


def current_order_rows(raw_orders: DataFrame) -> DataFrame:
    """Staged current row of every order (greatest load stamp; repeats once)."""
    return stage_orders(latest_rows(raw_orders, ["o_orderkey"], what="order row", carry=ORDER_CARRY))


def current_line_rows(raw_lineitem: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Staged current row of every line key; ``extra`` maps further raw columns to names to carry.

    The grouped aggregate combines repeated rows inside each task before the
    shuffle, so even a very large group of exact copies reaches one task as
    a handful of rows.
    """
    latest = latest_rows(raw_lineitem, ["l_orderkey", "l_linenumber"], what="line row",
                         carry=[*LINE_CARRY, *(extra or {})])
    return stage_line_items(latest, extra)


def enrich_lines(lines: DataFrame, orders: DataFrame, order_extra: Sequence[str] = (),
                 gather_by: str | None = None) -> DataFrame:
    """Join staged lines to staged orders (inner) and add amounts and the late flag.

    ``lines`` holds staged line rows, ``orders`` one staged row per order key.
    Lines without an order are dropped; ``_loaded_at`` is the line's.  The hashed line key is made
    after the join, since its text would be a third of what the join shuffles.  Columns
    the staged lines carry beyond the standard ones follow, in their order, and then
    the ``order_extra`` columns of the orders.  For a table parted by one of these, ``gather_by`` brings the
    rows of a partition together before the key and the amounts make them longer.
    """
    standard = set(stage_line_items_columns())
    extra = [c for c in lines.columns if c not in standard]
    o = orders.select(
        F.col("order_key").alias("_order_key"), "customer_key", "order_date", "order_status", *order_extra,
    )
    joined = lines.drop("order_item_key").join(o, F.col("order_key") == F.col("_order_key"), "inner")
    if gather_by:
        joined = joined.select(*[c for c in joined.columns if c not in UNUSED_IN_FACT]).hint("rebalance", gather_by)
    amounts = line_amounts(F.col("extended_price"), F.col("discount_rate"), F.col("tax_rate"))
    return joined.select(
        surrogate_key("order_key", "line_number").alias("order_item_key"),
        "order_key", "line_number", "customer_key", "part_key", "supplier_key",
        "order_date", "order_status", "ship_date", "commit_date", "receipt_date", "ship_mode",
        "return_flag", "quantity",
        *[amounts[name].alias(name) for name in
          ("gross_amount", "discount_amount", "net_amount", "tax_amount", "total_amount")],
        late_delivery(F.col("receipt_date"), F.col("commit_date")).alias("is_late_delivery"),
        "_loaded_at",
        *extra,
        *order_extra,
    )


def stage_line_items_columns() -> list[str]:
    return ["order_item_key", *[dst for _, dst in LINE_RENAMES], "_loaded_at"]



def order_items_enriched(raw_lineitem: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """One row per line key whose current row has a current order."""
    return enrich_lines(current_line_rows(raw_lineitem), current_order_rows(raw_orders))


def orders_fact(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order headers with line counts and exact totals; orders without lines are absent.

    ``order_items`` is the line fact, ``orders`` one staged row per order.
    """
    totals = order_items.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("tax_amount").alias("tax_amount"),
        F.sum("total_amount").alias("total_amount"),
        F.count_if(F.coalesce(F.col("is_late_delivery"), F.lit(False))).alias("late_item_count"),
    )
    header = orders.select(
        "order_key", "customer_key", "order_date", "order_status", "order_priority", "total_price",
    )
    return header.join(totals, "order_key", "inner").select(
        "order_key", "customer_key", "order_date", "order_status", "order_priority", "total_price",
        "item_count", "total_quantity", "gross_amount", "discount_amount", "net_amount",
        "tax_amount", "total_amount", "late_item_count",
    )


def customer_dimension(customers: DataFrame, nations: DataFrame, regions: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Current customers with geography and order history.

    ``customers`` are staged current customers, ``nations`` and ``regions``
    staged reference rows, ``orders`` one staged row per order.  A customer
    without orders has count 0 and NULL dates; a missing nation or region
    gives NULL names and never drops the customer.
    """
    geo = nations.join(
        regions, "region_key", "left",
    ).select("nation_key", "nation_name", "region_name")
    history = (
        orders.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
            F.count(F.lit(1)).alias("lifetime_orders"),
        )
    )
    with_geo = customers.join(geo, "nation_key", "left")
    return with_geo.join(history, "customer_key", "left").select(
        "customer_key", "customer_name", "market_segment", "account_balance", "nation_name",
        "region_name", "first_order_date", "most_recent_order_date",
        F.coalesce(F.col("lifetime_orders"), F.lit(0).cast("bigint")).alias("lifetime_orders"),
    )


def parts_dimension(part_catalog: DataFrame) -> DataFrame:
    """One row per part with its eight staged columns."""
    return stage_parts(part_catalog)


def monthly_revenue(orders_fact_rows: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Order count, net revenue and revenue incl. tax by order month, region and segment.

    Orders are first summed per customer and month, so the join to the
    dimension sees one row per customer and month however many orders a
    customer places; orders without a matching customer drop out.
    """
    per_customer = (
        orders_fact_rows.withColumn("order_month", F.trunc("order_date", "month"))
        .groupBy("customer_key", "order_month")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("net_amount").alias("net_revenue"),
            F.sum("total_amount").alias("gross_revenue_incl_tax"),
        )
    )
    dim = customers_dim.select("customer_key", "region_name", "market_segment")
    joined = per_customer.join(dim, "customer_key", "inner")
    return joined.groupBy("order_month", "region_name", "market_segment").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("gross_revenue_incl_tax").alias("gross_revenue_incl_tax"),
    )


def segment_restatement(orders_fact_rows: DataFrame, customers_dim: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue by the segment customers had when they ordered, next to that by their current segment.

    An order belongs to the last version of its customer (``history``, type 2) that began on or before the
    order's date, or to the first one if it is older than all; without a date it counts under the current segment.
    Each amount appears as ``_at_order`` and ``_current``, 0 where that view has no orders.

    Orders are first summed per customer and day, and each customer's few versions travel as one list, so the
    join sees one row per customer and day and nothing is multiplied.
    """
    sales = orders_fact_rows.where("customer_key is not null").groupBy("customer_key", "order_date").agg(
        F.count("*").alias("order_count"), F.sum("net_amount").alias("net_revenue"), F.sum("total_amount").alias("gross_revenue_incl_tax"))
    version = F.struct("valid_from", F.to_date("valid_from").alias("since"), F.col("market_segment").alias("segment"))
    versions = history.groupBy("customer_key").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    known = sales.join(customers_dim.select("customer_key", F.col("market_segment").alias("now")), "customer_key").join(
        versions, "customer_key", "left")
    begun = F.filter("versions", lambda v: v["since"] <= F.col("order_date"))
    then = F.when(F.col("order_date").isNull() | F.col("versions").isNull(), F.col("now")).when(
        F.size(begun) > 0, F.element_at(begun, -1)["segment"]).otherwise(F.get("versions", F.lit(0))["segment"])
    views = F.array(F.struct(F.lit("at_order").alias("view"), then.alias("market_segment")),
                    F.struct(F.lit("current").alias("view"), F.col("now").alias("market_segment")))
    measures = ["order_count", "net_revenue", "gross_revenue_incl_tax"]
    rows = known.select(F.trunc("order_date", "month").alias("order_month"), *measures, F.explode(views).alias("v")).select("*", "v.*")
    sums = rows.groupBy("order_month", "market_segment").agg(
        *(F.sum(F.when(F.col("view") == view, F.col(m))).alias(f"{m}_{view}") for m in measures for view in ("at_order", "current")))
    types = {f.name: f.dataType for f in sums.schema}

    def shown(measure: str, view: str) -> F.Column:
        name = f"{measure}_{view}"
        return F.when(F.col(f"order_count_{view}").isNull(), F.lit(0).cast(types[name])).otherwise(F.col(name)).alias(name)

    return sums.select("order_month", "market_segment", *(shown(m, view) for m in measures for view in ("at_order", "current")))


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All marts as lazy DataFrames from the raw tables (no writes)."""
    orders = current_order_rows(tables["raw_orders"])
    items = enrich_lines(current_line_rows(tables["raw_lineitem"]), orders)
    fct_orders = orders_fact(items, orders)
    dim_customers = customer_dimension(
        rename_customers(current_customers(tables["customer_feed"])),
        stage_nations(tables["geo_nations"]), stage_regions(tables["geo_regions"]), orders,
    )
    return {
        "fct_order_items": items,
        "fct_orders": fct_orders,
        "dim_customers": dim_customers,
        "dim_parts": parts_dimension(tables["part_catalog"]),
        "agg_monthly_revenue": monthly_revenue(fct_orders, dim_customers),
    }


def late_delivery_rate(order_items: DataFrame) -> DataFrame:
    """Per order month and ship mode (as delivered): lines, late lines and the late share.

    Lines with an unknown late flag (a missing commit or receipt date) count
    in ``lines`` but not in ``late_lines``; ``rated_lines`` counts those with
    a known flag, and ``late_share`` is late over rated lines.
    """
    flag = F.col("is_late_delivery")
    return (order_items.groupBy(F.trunc("order_date", "month").alias("order_month"), "ship_mode")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(flag).alias("rated_lines"),
                 F.count_if(F.coalesce(flag, F.lit(False))).alias("late_lines"))
            .withColumn("late_share", F.when(F.col("rated_lines") > 0,
                                             F.col("late_lines") / F.col("rated_lines"))))


def supplier_monthly_revenue(order_items: DataFrame) -> DataFrame:
    """Net revenue, lines and quantity per supplier and order month, with the supplier's share of the month.

    Lines of undated orders form their own month group (NULL).

    The month totals are a second aggregate of the per-supplier rows (one
    row per supplier and month), so a supplier that ships a large share of
    all lines never concentrates in one task.
    """
    per_supplier = (order_items.groupBy("supplier_key", F.trunc("order_date", "month").alias("order_month"))
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                         F.sum("net_amount").alias("net_revenue")))
    month_totals = per_supplier.groupBy(F.col("order_month").alias("_month")).agg(
        F.sum("net_revenue").alias("_month_net"))
    joined = per_supplier.join(month_totals, per_supplier["order_month"].eqNullSafe(month_totals["_month"]), "left")
    return joined.select(
        "order_month", "supplier_key", "lines", "quantity", "net_revenue",
        F.when(F.col("_month_net") != 0, (F.col("net_revenue") / F.col("_month_net")).cast("double"))
        .alias("share_of_month"))

"""Build and test every model in dependency order, and the daily refresh around it.

Tables are written aside, and what their tests ask of single rows is counted on the way.  The
remaining tests follow at once, before anything is built from the model.  A failed test, or a node
that errors, keeps all that depends on it from being published; it is also skipped, unless the run is there to
test everything.  The line fact is updated, not rebuilt, and like the customer history it is a stored
table of its own.  The outcome of each node (model, test, snapshot, load or freshness check) is reported
as one row.

The graph is small and fixed, so the driver walks it in order; every node's
work runs as Spark jobs over the full tables.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwell.operators import checks
from orderwell.plans import data_tests, incremental, marts, snapshots, staging
from orderwell.sources import catalog
from orderwell.sources.sinks import publish_view

REPORT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("node", T.StringType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


@dataclass
class Node:
    name: str
    kind: str                      # 'view', 'table', or 'incremental' and 'snapshot', which keep a table themselves
    depends_on: list[str]
    build: Callable[[dict[str, DataFrame]], DataFrame]


@dataclass
class Run:
    """Outcomes collected while walking the graph."""
    results: list[tuple] = field(default_factory=list)
    blocked: set[str] = field(default_factory=set)
    failures: dict[str, int] = field(default_factory=dict)

    def add(self, node, kind, status, failures=None, rows=None, seconds=0.0, message=None):
        self.results.append((len(self.results), node, kind, status, failures, rows, float(seconds), message))

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.results, REPORT_SCHEMA)


def model_graph(raw: dict[str, DataFrame], namespace: str, as_of: dt.datetime) -> list[Node]:
    """The models in dependency order; ``raw`` maps raw table names to DataFrames."""
    return [
        Node("stg_orders", "view", [], lambda m: staging.stage_orders(raw["raw_orders"])),
        Node("stg_line_items", "view", [], lambda m: staging.stage_line_items(raw["raw_lineitem"])),
        Node("stg_customers", "view", [], lambda m: staging.stage_customers(raw["customer_feed"])),
        Node("stg_nations", "view", [], lambda m: staging.stage_nations(raw["geo_nations"])),
        Node("stg_regions", "view", [], lambda m: staging.stage_regions(raw["geo_regions"])),
        Node("stg_parts", "view", [], lambda m: staging.stage_parts(raw["part_catalog"])),
        Node("stg_suppliers", "view", [], lambda m: staging.stage_suppliers(raw["supplier_list"])),
        Node("fct_order_items", "incremental", ["stg_orders", "stg_line_items"],
             lambda m: incremental.increment_order_items(raw["raw_orders"].sparkSession, raw["raw_lineitem"], raw["raw_orders"],
                                                         f"{namespace}.fct_order_items")),
        Node("fct_orders", "table", ["fct_order_items", "stg_orders"],
             lambda m: marts.orders_fact(m["fct_order_items"], marts.current_order_rows(raw["raw_orders"]))),
        Node("dim_customers", "table", ["stg_customers", "stg_nations", "stg_regions", "stg_orders"],
             lambda m: marts.customer_dimension(m["stg_customers"], m["stg_nations"], m["stg_regions"],
                                                marts.current_order_rows(raw["raw_orders"]))),
        Node("dim_parts", "table", ["stg_parts"], lambda m: marts.parts_dimension(raw["part_catalog"])),
        Node("agg_monthly_revenue", "table", ["fct_orders", "dim_customers"],
             lambda m: marts.monthly_revenue(m["fct_orders"], m["dim_customers"])),
        Node("snap_customers", "snapshot", ["stg_customers"],
             lambda m: snapshots.snapshot_customers(
                 m["stg_customers"].sparkSession,
                 snapshots.customers_to_compare(raw["customer_feed"], as_of),
                 f"{namespace}.snap_customers", as_of)),
    ]


def _downstream(graph: list[Node], failed: str) -> set[str]:
    out, frontier = set(), {failed}
    while frontier:
        nxt = {n.name for n in graph if set(n.depends_on) & frontier} - out
        out |= nxt
        frontier = nxt
    return out


def _build(spark: SparkSession, node: Node, built: dict[str, DataFrame], tests: list[data_tests.DataTest],
           table: str, publish: bool, source: str | None) -> tuple[DataFrame, dict[str, int]]:
    """Build a node and count its rows and what its tests ask of single rows, in one pass."""
    df, counts = node.build(built), {"rows": F.count("*"), **data_tests.row_counts(t for t in tests if t.model == node.name)}
    if node.kind == "table":
        path, counted = catalog.write_aside(df, node.name, counts)
        return (catalog.switch(spark, table, df.schema, path) if publish else spark.read.schema(df.schema).parquet(path)), counted
    if node.kind == "view" and publish:
        if source:
            staging.publish_staging_view(spark, node.name, source)
        else:
            publish_view(df, node.name)
    return df, df.agg(*(c.alias(name) for name, c in counts.items())).first().asDict()


def build_and_test(spark: SparkSession, graph: list[Node], namespace: str, run: Run | None = None,
                   skip: bool = True, paths: Mapping[str, str] | None = None) -> Run:
    """Walk the graph: build each node, run its tests, hold back what depends on a failure.

    A test runs as soon as every model it reads is built.  What is held back isn't built
    either, unless ``skip`` is false.  Views read the raw tables' folders where ``paths`` names them.
    """
    run = run or Run()
    catalog.create_namespace(spark, namespace)
    built: dict[str, DataFrame] = {}
    pending = [t for t in data_tests.DATA_TESTS if t.model in {n.name for n in graph}]
    for node in graph:
        counted: dict[str, int] = {}
        if node.name in run.blocked and skip:
            run.add(node.name, node.kind, "skipped")
        else:
            started, source = time.time(), (paths or {}).get(staging.STAGING_SOURCES.get(node.name, ""))
            try:
                built[node.name], counted = _build(spark, node, built, pending, f"{namespace}.{node.name}",
                                                   node.name not in run.blocked, source)
            except Exception as err:
                run.add(node.name, node.kind, "error", seconds=time.time() - started, message=str(err))
                run.blocked |= {node.name} | _downstream(graph, node.name)
            else:
                run.add(node.name, node.kind, "success", rows=counted["rows"], seconds=time.time() - started)
        pending = _run_ready_tests(graph, pending, built, run, counted)
        if skip:
            hopeless = [t for t in pending if any(m in run.blocked and m not in built for m in t.needs)]
            pending = [t for t in pending if t not in hopeless]
            for test in hopeless:
                run.add(test.name, "test", "skipped")
    for test in pending:
        run.add(test.name, "test", "skipped")
    return run


def _run_ready_tests(graph: list[Node], pending: list[data_tests.DataTest], built: dict[str, DataFrame], run: Run,
                     counted: Mapping[str, int]) -> list[data_tests.DataTest]:
    """Run the tests whose models are all built; returns those that still wait for one."""
    ready = [t for t in pending if all(m in built for m in t.needs)]
    if ready:
        started = time.time()
        found = data_tests.count_failures(built, ready, counted)
        each = (time.time() - started) / len(ready)
        for test in ready:
            failed = found[test.name] > 0
            run.add(test.name, "test", "fail" if failed else "pass", failures=found[test.name], seconds=each)
            if failed:
                run.blocked |= _downstream(graph, test.model)
        run.failures |= found
    return [t for t in pending if t not in ready]


def build_all_models(spark: SparkSession, raw: dict[str, DataFrame], namespace: str, as_of: dt.datetime,
                     paths: Mapping[str, str] | None = None) -> DataFrame:
    """Build and test every model and the customer snapshot; one report row per node."""
    return build_and_test(spark, model_graph(raw, namespace, as_of), namespace, paths=paths).report(spark)


def report_tests(spark: SparkSession, raw: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Build every tested model from scratch and report each test: ``model, column_name, test, failures, status``.

    Models that depend on a failed test are built and tested, but not published to ``namespace``.
    """
    tested = {t.model for t in data_tests.DATA_TESTS}
    helpers = {"stg_nations", "stg_regions"}
    graph = [n for n in model_graph(raw, namespace, dt.datetime.now(dt.timezone.utc)) if n.name in tested | helpers]
    for node in graph:
        if node.name == "fct_order_items":
            node.kind, node.build = "table", lambda m: marts.order_items_enriched(raw["raw_lineitem"], raw["raw_orders"])
    run = build_and_test(spark, graph, namespace, skip=False)
    broken = [r for r in run.results if r[3] == "error"]
    if broken:
        raise RuntimeError(f"{broken[0][1]} could not be built: {broken[0][7]}")
    return spark.createDataFrame(
        [(t.model, t.column, t.test, run.failures[t.name], "fail" if run.failures[t.name] else "pass") for t in data_tests.DATA_TESTS],
        "model string, column_name string, test string, failures long, status string")


def _customer_dimension(raw: dict[str, DataFrame]) -> DataFrame:
    return marts.customer_dimension(
        staging.stage_customers(raw["customer_feed"]), staging.stage_nations(raw["geo_nations"]),
        staging.stage_regions(raw["geo_regions"]), marts.current_order_rows(raw["raw_orders"]))


def publish_marts(spark: SparkSession, raw: dict[str, DataFrame], namespace: str = "marts",
                  history_namespace: str = "snapshots") -> DataFrame:
    """Publish the five marts and the customer history as tables, each replaced in one step once it is written.

    Returns (namespace, table_name, row_count, column_count), read back from the published tables.
    """
    items = catalog.publish(marts.order_items_enriched(raw["raw_lineitem"], raw["raw_orders"]), namespace, "fct_order_items")
    orders = catalog.publish(marts.orders_fact(items, marts.current_order_rows(raw["raw_orders"])), namespace, "fct_orders")
    customers = catalog.publish(_customer_dimension(raw), namespace, "dim_customers")
    catalog.publish(marts.parts_dimension(raw["part_catalog"]), namespace, "dim_parts")
    catalog.publish(marts.monthly_revenue(orders, customers), namespace, "agg_monthly_revenue")
    catalog.publish(snapshots.history_of_deliveries(raw["customer_feed"]), history_namespace, "snap_customers")
    tables = [(namespace, name) for name in ("fct_order_items", "fct_orders", "dim_customers", "dim_parts", "agg_monthly_revenue")]
    listed = []
    for space, name in [*tables, (history_namespace, "snap_customers")]:
        table = catalog.read(spark, f"{space}.{name}")
        listed.append(table.agg(F.count("*").alias("row_count")).select(
            F.lit(space).alias("namespace"), F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")))
    return reduce(DataFrame.unionByName, listed)


REVENUE_GROUP = ["order_month", "region_name", "market_segment"]
REVENUE = ["order_count", "net_revenue", "gross_revenue_incl_tax"]


def revenue_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Groups of the revenue mart that differ between two states of it, with both states' amounts.

    A group that a state lacks counts as 0 there.  NULL equals NULL, as a key and as an amount.
    """
    def side(rows: DataFrame, name: str, other: str) -> DataFrame:
        amounts = F.struct(*REVENUE)
        return rows.select(*REVENUE_GROUP, amounts.alias(name), F.lit(None).cast(after.select(amounts.alias("a")).schema["a"].dataType).alias(other))

    rows = side(after, "after", "before").select(*REVENUE_GROUP, "before", "after")
    if before is not None:
        rows = rows.unionByName(side(before, "before", "after"))
    both = rows.groupBy(*REVENUE_GROUP).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    types = {f.name: f.dataType for f in after.schema}
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *REVENUE_GROUP, *(F.when(F.col(when).isNull(), F.lit(0).cast(types[c])).otherwise(F.col(f"{when}.{c}")).alias(f"{c}_{when}")
                          for c in REVENUE for when in ("before", "after")))


def refresh_marts(spark: SparkSession, raw: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Bring the stored marts up to date after a load, and return the revenue groups that changed.

    The line fact takes the lines loaded since its last run; the order fact, the customer dimension and the
    revenue mart are built anew from it, aside, and replaced.  Without new rows nothing changes.
    """
    catalog.create_namespace(spark, namespace)
    # These rows stay readable: replacing the table only points it at another folder.
    before = catalog.read(spark, f"{namespace}.agg_monthly_revenue")
    items = incremental.increment_order_items(spark, raw["raw_lineitem"], raw["raw_orders"], f"{namespace}.fct_order_items")
    orders = catalog.publish(marts.orders_fact(items, marts.current_order_rows(raw["raw_orders"])), namespace, "fct_orders")
    customers = catalog.publish(_customer_dimension(raw), namespace, "dim_customers")
    return revenue_changes(before, catalog.publish(marts.monthly_revenue(orders, customers), namespace, "agg_monthly_revenue"))


FRESHNESS_LIMITS = (dt.timedelta(hours=24), dt.timedelta(hours=48))


def daily_refresh(spark: SparkSession, landing_root: str, warehouse_root: str,
                  reference: dict[str, DataFrame], run_time: dt.datetime, namespace: str = "marts") -> DataFrame:
    """One daily run: load new files, check freshness, build and test, snapshot.

    Orders and lines load separately from ``landing_root/orders`` and
    ``landing_root/lineitem`` into ``warehouse_root/raw_<table>/stream`` (a
    batch-written ``history`` part beside it, if any, is read too).  A failed
    load or a freshness error skips the models that read that source.  Marts and history are tables
    of ``namespace``; the line fact there takes only lines that earlier runs haven't.
    ``reference`` holds the customer feed, parts, suppliers, nations and
    regions.
    """
    from orderwell.schemas import LINEITEM_FIELDS, ORDERS_FIELDS
    from orderwell.sources.sinks import read_stored
    from orderwell.streaming.file_loader import LoadFailed, load_new_files

    run = Run()
    raw: dict[str, DataFrame] = dict(reference)
    graph_sources = {"raw_orders": ["stg_orders"], "raw_lineitem": ["stg_line_items"]}
    probe = model_graph(raw, "", run_time)
    for table, fields, name in (("orders", ORDERS_FIELDS, "raw_orders"),
                                ("lineitem", LINEITEM_FIELDS, "raw_lineitem")):
        started = time.time()
        try:
            load_new_files(spark, f"{landing_root}/{table}", fields, f"{warehouse_root}/{name}/stream",
                           f"{warehouse_root}/_checkpoints/{name}", run_time)
            run.add(f"load_{table}", "load", "success", seconds=time.time() - started)
        except LoadFailed as err:
            run.add(f"load_{table}", "load", "error", seconds=time.time() - started,
                    message=str(err))
            for first in graph_sources[name]:
                run.blocked |= {first} | _downstream(probe, first)
        columns = [*fields.fieldNames(), "_loaded_at"]
        frame = spark.createDataFrame(
            [], T.StructType(fields.fields + [T.StructField("_loaded_at", T.TimestampType())]))
        for part in ("history", "stream"):
            stored = read_stored(spark, f"{warehouse_root}/{name}/{part}")
            if stored is not None:
                frame = frame.unionByName(stored.select(*columns))
        raw[name] = frame
        fresh = checks.source_freshness(frame, table, run_time, *FRESHNESS_LIMITS).first()
        run.add(f"freshness_{table}", "freshness", fresh["status"],
                message=f"newest load {fresh['max_loaded_at']}, age {fresh['age_seconds']} s")
        if fresh["status"] == "error":
            for first in graph_sources[name]:
                run.blocked |= {first} | _downstream(probe, first)
    return build_and_test(spark, model_graph(raw, namespace, run_time), namespace, run).report(spark)

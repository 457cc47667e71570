"""Fixed schemas of the raw tables and the landing files.

Landing files bind fields by position, so readers always pass one of these
schemas and never infer one.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ORDERS_FIELDS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", MONEY),
    T.StructField("o_orderdate", T.DateType()),
    T.StructField("o_orderpriority", T.StringType()),
    T.StructField("o_clerk", T.StringType()),
    T.StructField("o_shippriority", T.IntegerType()),
    T.StructField("o_comment", T.StringType()),
])

LINEITEM_FIELDS = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", MONEY),
    T.StructField("l_extendedprice", MONEY),
    T.StructField("l_discount", MONEY),
    T.StructField("l_tax", MONEY),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.DateType()),
    T.StructField("l_commitdate", T.DateType()),
    T.StructField("l_receiptdate", T.DateType()),
    T.StructField("l_shipinstruct", T.StringType()),
    T.StructField("l_shipmode", T.StringType()),
    T.StructField("l_comment", T.StringType()),
])

AUDIT_FIELDS = [
    T.StructField("_loaded_at", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
]

RAW_ORDERS = T.StructType(ORDERS_FIELDS.fields + AUDIT_FIELDS)
RAW_LINEITEM = T.StructType(LINEITEM_FIELDS.fields + AUDIT_FIELDS)

CUSTOMER_FIELDS = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_address", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_phone", T.StringType()),
    T.StructField("c_acctbal", MONEY),
    T.StructField("c_mktsegment", T.StringType()),
])

# One node of a run-result document; fields the reports do not use are not read.
RUN_NODE = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("status", T.StringType()),
    # Read as text, so that an odd value costs only itself and not the document.
    T.StructField("execution_time", T.StringType()),
    T.StructField("message", T.StringType()),
])

RUN_DOCUMENT = T.StructType([
    T.StructField("results", T.ArrayType(RUN_NODE)),
])

# Landing file layout per raw table: folder name below the landing root and field schema.
LANDING_TABLES = {
    "orders": ORDERS_FIELDS,
    "lineitem": LINEITEM_FIELDS,
}

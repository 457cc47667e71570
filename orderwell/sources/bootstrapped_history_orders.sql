-- History orders before 2026-06-01 from the extract, stamped 2026-06-01 02:00 UTC.
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
       o_shippriority, o_comment, TIMESTAMPTZ '2026-06-01 02:00:00+00' AS _loaded_at
FROM raw_orders WHERE o_orderdate < DATE '2026-06-01'

-- Orders with more than one distinct delivered row, and which fields changed.
SELECT o_orderkey AS order_key, count(*)::BIGINT AS versions, min(_loaded_at) AS first_loaded_at,
       max(_loaded_at) AS last_loaded_at,
       count(DISTINCT coalesce(CAST(o_custkey AS VARCHAR), chr(0) || 'null')) > 1 AS custkey_changed,
       count(DISTINCT coalesce(o_orderstatus, chr(0) || 'null')) > 1 AS orderstatus_changed,
       count(DISTINCT coalesce(CAST(o_totalprice AS VARCHAR), chr(0) || 'null')) > 1 AS totalprice_changed,
       count(DISTINCT coalesce(CAST(o_orderdate AS VARCHAR), chr(0) || 'null')) > 1 AS orderdate_changed,
       count(DISTINCT coalesce(o_orderpriority, chr(0) || 'null')) > 1 AS orderpriority_changed
FROM (SELECT DISTINCT * FROM raw_orders)
GROUP BY o_orderkey
HAVING count(*) > 1

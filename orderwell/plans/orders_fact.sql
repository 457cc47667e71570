-- Order fact: current order headers with totals over their current, joined lines.
WITH cur_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_lineitem)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
totals AS (
    SELECT l_orderkey AS order_key, count(*)::BIGINT AS item_count,
           sum(l_quantity) AS total_quantity, sum(l_extendedprice) AS gross_amount,
           sum(l_extendedprice * l_discount) AS discount_amount,
           sum(l_extendedprice * (1 - l_discount)) AS net_amount,
           sum(l_extendedprice * (1 - l_discount) * l_tax) AS tax_amount,
           sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS total_amount,
           count(*) FILTER (WHERE l_receiptdate > l_commitdate)::BIGINT AS late_item_count
    FROM cur_lines WHERE l_orderkey IN (SELECT o_orderkey FROM cur_orders)
    GROUP BY l_orderkey
)
SELECT o.o_orderkey AS order_key, o.o_custkey AS customer_key, o.o_orderdate AS order_date,
       CASE o.o_orderstatus WHEN 'F' THEN 'fulfilled' WHEN 'O' THEN 'open'
            WHEN 'P' THEN 'partially_fulfilled' END AS order_status,
       o.o_orderpriority AS order_priority, o.o_totalprice AS total_price,
       t.item_count, t.total_quantity, t.gross_amount, t.discount_amount, t.net_amount,
       t.tax_amount, t.total_amount, t.late_item_count
FROM cur_orders o JOIN totals t ON o.o_orderkey = t.order_key

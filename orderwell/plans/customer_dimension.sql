-- Customer dimension: current customers with geography and order history.
WITH cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
history AS (
    SELECT o_custkey, min(o_orderdate) AS first_order_date,
           max(o_orderdate) AS most_recent_order_date, count(*)::BIGINT AS lifetime_orders
    FROM cur_orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
SELECT c.c_custkey AS customer_key, c.c_name AS customer_name, c.c_mktsegment AS market_segment,
       c.c_acctbal AS account_balance, n.n_name AS nation_name, r.r_name AS region_name,
       h.first_order_date, h.most_recent_order_date,
       coalesce(h.lifetime_orders, 0)::BIGINT AS lifetime_orders
FROM cur_customers c
LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
LEFT JOIN history h ON h.o_custkey = c.c_custkey

-- Monthly revenue: orders with lines, joined to current customers, by month, region and segment.
WITH cur_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_lineitem)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
),
totals AS (
    SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS net_amount,
           sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS total_amount
    FROM cur_lines GROUP BY l_orderkey
),
dim AS (
    SELECT c.c_custkey, r.r_name AS region_name, c.c_mktsegment AS market_segment
    FROM cur_customers c
    LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
    LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
)
SELECT CAST(date_trunc('month', o.o_orderdate) AS DATE) AS order_month, d.region_name,
       d.market_segment, count(*)::BIGINT AS order_count, sum(t.net_amount) AS net_revenue,
       sum(t.total_amount) AS gross_revenue_incl_tax
FROM cur_orders o
JOIN totals t ON t.l_orderkey = o.o_orderkey
JOIN dim d ON d.c_custkey = o.o_custkey
GROUP BY 1, 2, 3

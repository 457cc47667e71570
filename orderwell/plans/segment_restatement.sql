-- Monthly revenue by the segment a customer had when ordering, next to its current segment.
WITH cur_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_lineitem) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
),
deliveries AS (
    SELECT *, row_number() OVER w = 1 AS first_row, lag(c_mktsegment) OVER w AS segment, lag(c_acctbal) OVER w AS balance, lag(c_address) OVER w AS address
    FROM (SELECT DISTINCT * FROM customer_feed) WINDOW w AS (PARTITION BY c_custkey ORDER BY _loaded_at)
),
versions AS (
    SELECT c_custkey, _loaded_at AS valid_from, c_mktsegment FROM deliveries
    WHERE first_row OR c_mktsegment IS DISTINCT FROM segment OR c_acctbal IS DISTINCT FROM balance OR c_address IS DISTINCT FROM address
),
sales AS (
    SELECT o_orderkey, o_custkey, o_orderdate, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
           sum(l_extendedprice * (1 - l_discount)) AS net, sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS gross
    FROM cur_orders JOIN cur_lines ON l_orderkey = o_orderkey GROUP BY ALL
),
dated AS (
    SELECT o_orderkey, arg_max(struct_pack(s := v.c_mktsegment), v.valid_from) FILTER (CAST(v.valid_from AT TIME ZONE 'UTC' AS DATE) <= o_orderdate) AS valid,
           arg_min(struct_pack(s := v.c_mktsegment), v.valid_from) AS oldest
    FROM sales JOIN versions v ON v.c_custkey = o_custkey GROUP BY o_orderkey
),
both_views AS (
    SELECT order_month, net, gross, c.c_mktsegment AS now_segment,
           CASE WHEN o_orderdate IS NULL THEN c.c_mktsegment WHEN valid IS NULL THEN oldest.s ELSE valid.s END AS then_segment
    FROM sales JOIN cur_customers c ON c.c_custkey = o_custkey JOIN dated USING (o_orderkey)
),
stacked AS (
    SELECT order_month, then_segment AS market_segment, 1 AS n, 0 AS m, net, 0 AS net_now, gross, 0 AS gross_now FROM both_views
    UNION ALL SELECT order_month, now_segment, 0, 1, 0, net, 0, gross FROM both_views
)
SELECT order_month, market_segment, sum(n)::BIGINT AS order_count_at_order, sum(m)::BIGINT AS order_count_current,
       sum(net) AS net_revenue_at_order, sum(net_now) AS net_revenue_current,
       sum(gross) AS gross_revenue_incl_tax_at_order, sum(gross_now) AS gross_revenue_incl_tax_current
FROM stacked GROUP BY 1, 2

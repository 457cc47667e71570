-- Why customers and orders are set aside: every broken data test of their current rows.
WITH cur_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_lineitem) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed) QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
),
bad_customers AS (
    SELECT c_custkey FROM cur_customers LEFT JOIN geo_nations ON c_nationkey = n_nationkey
    LEFT JOIN geo_regions ON n_regionkey = r_regionkey WHERE r_name IS NULL
)
SELECT 'customer' AS entity, c_custkey AS entity_key, 'region_missing' AS reason FROM bad_customers
UNION ALL SELECT 'order', o_orderkey, 'customer_missing' FROM cur_orders WHERE o_custkey IS NULL
UNION ALL SELECT 'order', o_orderkey, 'customer_unknown' FROM cur_orders
    WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM cur_customers)
UNION ALL SELECT 'order', o_orderkey, 'customer_quarantined' FROM cur_orders WHERE o_custkey IN (SELECT c_custkey FROM bad_customers)
UNION ALL SELECT DISTINCT 'order', l_orderkey, 'discount_out_of_range' FROM cur_lines WHERE l_discount < 0 OR l_discount > 0.10
UNION ALL SELECT DISTINCT 'order', l_orderkey, 'negative_net_amount' FROM cur_lines WHERE l_extendedprice * (1 - l_discount) < 0
UNION ALL SELECT 'order', o_orderkey, 'totals_differ' FROM cur_orders JOIN cur_lines ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, o_totalprice
    HAVING abs(o_totalprice - sum(l_extendedprice * (1 - l_discount) * (1 + l_tax))) > 1.00

-- Key values occurring in more than one row of staged orders, lines and customers.
WITH cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
)
SELECT 'stg_orders' AS model, 'order_key' AS column_name, CAST(o_orderkey AS VARCHAR) AS value,
       count(*)::BIGINT AS n_records
FROM raw_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'stg_line_items', 'order_item_key',
       md5(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR)), count(*)::BIGINT
FROM raw_lineitem GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_key', CAST(c_custkey AS VARCHAR), count(*)::BIGINT
FROM cur_customers WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1

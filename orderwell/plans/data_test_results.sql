-- Failures of the twenty data tests over the staging models and marts.
WITH stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key,
           CASE o_orderstatus WHEN 'F' THEN 'fulfilled' WHEN 'O' THEN 'open'
                WHEN 'P' THEN 'partially_fulfilled' END AS order_status
    FROM raw_orders
),
stg_line_items AS (
    SELECT md5(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR)) AS order_item_key,
           l_discount AS discount_rate
    FROM raw_lineitem
),
cur_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_feed)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)
),
stg_customers AS (SELECT c_custkey AS customer_key FROM cur_customers),
cur_lines AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_lineitem)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY l_orderkey, l_linenumber)
),
cur_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_orders)
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY o_orderkey)
),
fct_order_items AS (
    SELECT md5(CAST(l.l_orderkey AS VARCHAR) || '-' || CAST(l.l_linenumber AS VARCHAR)) AS order_item_key,
           l.l_orderkey AS order_key,
           l.l_extendedprice * (1 - l.l_discount) AS net_amount,
           l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax) AS total_amount
    FROM cur_lines l JOIN cur_orders o ON l.l_orderkey = o.o_orderkey
),
fct_orders AS (
    SELECT o.o_orderkey AS order_key, o.o_custkey AS customer_key, o.o_totalprice AS total_price,
           t.total_amount
    FROM cur_orders o
    JOIN (SELECT order_key, sum(total_amount) AS total_amount FROM fct_order_items GROUP BY 1) t
      ON t.order_key = o.o_orderkey
),
dim_customers AS (
    SELECT c.c_custkey AS customer_key, r.r_name AS region_name
    FROM cur_customers c
    LEFT JOIN geo_nations n ON c.c_nationkey = n.n_nationkey
    LEFT JOIN geo_regions r ON n.n_regionkey = r.r_regionkey
),
results AS (
    SELECT 'stg_orders' AS model, 'order_key' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT order_key FROM stg_orders WHERE order_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_orders', 'order_key', 'not_null',
           (SELECT count(*) FROM stg_orders WHERE order_key IS NULL)
    UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values',
           (SELECT count(DISTINCT order_status) FROM stg_orders
            WHERE order_status NOT IN ('fulfilled', 'open', 'partially_fulfilled'))
    UNION ALL SELECT 'stg_orders', 'customer_key', 'not_null',
           (SELECT count(*) FROM stg_orders WHERE customer_key IS NULL)
    UNION ALL SELECT 'stg_orders', 'customer_key', 'relationships',
           (SELECT count(*) FROM stg_orders WHERE customer_key IS NOT NULL
              AND customer_key NOT IN (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL))
    UNION ALL SELECT 'stg_line_items', 'order_item_key', 'unique',
           (SELECT count(*) FROM (SELECT order_item_key FROM stg_line_items
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_line_items', 'order_item_key', 'not_null',
           (SELECT count(*) FROM stg_line_items WHERE order_item_key IS NULL)
    UNION ALL SELECT 'stg_line_items', 'discount_rate', 'accepted_range',
           (SELECT count(*) FROM stg_line_items WHERE discount_rate < 0 OR discount_rate > 0.10)
    UNION ALL SELECT 'stg_customers', 'customer_key', 'unique',
           (SELECT count(*) FROM (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_customers', 'customer_key', 'not_null',
           (SELECT count(*) FROM stg_customers WHERE customer_key IS NULL)
    UNION ALL SELECT 'fct_order_items', 'order_item_key', 'unique',
           (SELECT count(*) FROM (SELECT order_item_key FROM fct_order_items
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_order_items', 'order_item_key', 'not_null',
           (SELECT count(*) FROM fct_order_items WHERE order_item_key IS NULL)
    UNION ALL SELECT 'fct_order_items', 'net_amount', 'expression_is_true',
           (SELECT count(*) FROM fct_order_items WHERE NOT (net_amount >= 0))
    UNION ALL SELECT 'fct_orders', 'order_key', 'unique',
           (SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fct_orders', 'order_key', 'not_null',
           (SELECT count(*) FROM fct_orders WHERE order_key IS NULL)
    UNION ALL SELECT 'fct_orders', 'customer_key', 'relationships',
           (SELECT count(*) FROM fct_orders WHERE customer_key IS NOT NULL
              AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL))
    UNION ALL SELECT 'fct_orders', 'total_price', 'order_totals',
           (SELECT count(*) FROM fct_orders WHERE abs(total_price - total_amount) > 1.00)
    UNION ALL SELECT 'dim_customers', 'customer_key', 'unique',
           (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customers', 'customer_key', 'not_null',
           (SELECT count(*) FROM dim_customers WHERE customer_key IS NULL)
    UNION ALL SELECT 'dim_customers', 'region_name', 'not_null',
           (SELECT count(*) FROM dim_customers WHERE region_name IS NULL)
)
SELECT model, column_name, test, failures::BIGINT AS failures,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM results

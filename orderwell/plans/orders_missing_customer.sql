-- Staged order rows without a customer key.
SELECT * FROM (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS order_status_code,
           CASE o_orderstatus WHEN 'F' THEN 'fulfilled' WHEN 'O' THEN 'open'
                WHEN 'P' THEN 'partially_fulfilled' END AS order_status,
           o_totalprice AS total_price, o_orderdate AS order_date, o_orderpriority AS order_priority,
           o_clerk AS clerk_name, o_shippriority AS ship_priority, _loaded_at
    FROM raw_orders)
WHERE customer_key IS NULL

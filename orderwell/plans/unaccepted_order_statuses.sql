-- Decoded order statuses outside the accepted list; NULL passes.
SELECT order_status AS value, count(*)::BIGINT AS n_records FROM (
    SELECT CASE o_orderstatus WHEN 'F' THEN 'fulfilled' WHEN 'O' THEN 'open'
                WHEN 'P' THEN 'partially_fulfilled' END AS order_status
    FROM raw_orders)
WHERE order_status IS NOT NULL AND order_status NOT IN ('fulfilled', 'open', 'partially_fulfilled')
GROUP BY order_status

-- The customer reference table: each customer's row from its latest delivery.
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment
FROM (SELECT DISTINCT * FROM customer_feed)
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)

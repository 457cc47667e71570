-- Staged customers: each customer's row from its latest delivery, renamed.
SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
       c_nationkey AS nation_key, c_phone AS phone_number, c_acctbal AS account_balance,
       c_mktsegment AS market_segment
FROM (SELECT DISTINCT * FROM customer_feed)
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)

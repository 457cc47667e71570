-- Current customers with customer 1 moved to the AUTOMOBILE segment.
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal,
       CASE WHEN c_custkey = 1 THEN 'AUTOMOBILE' ELSE c_mktsegment END AS c_mktsegment
FROM (SELECT DISTINCT * FROM customer_feed)
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY c_custkey)

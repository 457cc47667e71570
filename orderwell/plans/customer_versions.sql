-- Type-2 customer history replayed over every delivery time of the feed.
WITH deliveries AS (
    SELECT DISTINCT * FROM customer_feed
),
per_key AS (
    SELECT *, row_number() OVER w = 1 AS first_row,
           lag(c_mktsegment) OVER w AS prev_segment, lag(c_acctbal) OVER w AS prev_balance,
           lag(c_address) OVER w AS prev_address
    FROM deliveries
    WINDOW w AS (PARTITION BY c_custkey ORDER BY _loaded_at)
),
starts AS (
    SELECT * FROM per_key
    WHERE first_row
       OR c_mktsegment IS DISTINCT FROM prev_segment
       OR c_acctbal IS DISTINCT FROM prev_balance
       OR c_address IS DISTINCT FROM prev_address
)
SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
       c_nationkey AS nation_key, c_phone AS phone_number, c_acctbal AS account_balance,
       c_mktsegment AS market_segment,
       md5(CAST(c_custkey AS VARCHAR) || '|' || strftime(_loaded_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS version_id,
       _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY c_custkey ORDER BY _loaded_at) AS valid_to
FROM starts

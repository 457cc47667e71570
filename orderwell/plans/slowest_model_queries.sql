-- The 20 slowest queries tagged warehouse_models in the 7 days before 2026-07-02 00:00 UTC.
SELECT start_time,
       sign(total_elapsed_time) * ((abs(total_elapsed_time)::HUGEINT * 20 + 1000) // 2000) / 10.0 AS seconds,
       sign(bytes_scanned) * ((abs(bytes_scanned)::HUGEINT * 200 + 1073741824) // 2147483648) / 100.0 AS gb_scanned,
       partitions_scanned, partitions_total, left(query_text, 120) AS query_start
FROM query_history
WHERE query_tag = 'warehouse_models'
  AND start_time >= TIMESTAMPTZ '2026-07-02 00:00:00+00' - INTERVAL 168 HOUR
ORDER BY total_elapsed_time DESC, query_id
LIMIT 20

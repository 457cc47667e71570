-- Credits per warehouse over the 30 days before 2026-07-02 00:00 UTC, highest first.
SELECT warehouse_name, round(sum(credits_used), 2) AS credits
FROM (SELECT DISTINCT * FROM warehouse_metering
      WHERE start_time >= TIMESTAMPTZ '2026-07-02 00:00:00+00' - INTERVAL 720 HOUR)
GROUP BY warehouse_name
ORDER BY credits DESC, warehouse_name

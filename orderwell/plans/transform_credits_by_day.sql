-- Daily credits of TRANSFORM_WH over the 30 days before 2026-07-02 00:00 UTC.
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, round(sum(credits_used), 2) AS credits
FROM (SELECT DISTINCT * FROM warehouse_metering
      WHERE warehouse_name = 'TRANSFORM_WH'
        AND start_time >= TIMESTAMPTZ '2026-07-02 00:00:00+00' - INTERVAL 720 HOUR)
GROUP BY 1
ORDER BY 1

-- First time TRANSFORM_WH's month-to-date credits reach 75%, 100% and 110% of 30 credits.
WITH rows AS (
    SELECT DISTINCT * FROM warehouse_metering WHERE warehouse_name = 'TRANSFORM_WH'
),
running AS (
    SELECT CAST(date_trunc('month', CAST(start_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, start_time,
           sum(credits_used) OVER (PARTITION BY date_trunc('month', CAST(start_time AT TIME ZONE 'UTC' AS DATE))
                                   ORDER BY start_time) AS to_date
    FROM rows
),
levels AS (
    SELECT * FROM (VALUES (75, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE')) v(percent, action)
)
SELECT r.month, l.percent::INTEGER AS percent, l.action, min(r.start_time) AS reached_at
FROM running r JOIN levels l ON r.to_date >= l.percent * 30 / 100.0
GROUP BY 1, 2, 3

-- Metered credits by warehouse and query tag, shared by running time within each metered span.
WITH metered AS (SELECT DISTINCT * FROM warehouse_metering),
used AS (
    SELECT m.warehouse_name, m.start_time AS span, m.credits_used, q.query_tag, q.query_id,
           epoch_us(least(m.end_time, q.end_time)) - epoch_us(greatest(m.start_time, q.start_time)) AS us
    FROM metered m JOIN query_history q
      ON q.warehouse_name = m.warehouse_name AND q.start_time < m.end_time AND q.end_time > m.start_time
    WHERE q.end_time > q.start_time
),
shared AS (
    SELECT *, CAST(credits_used AS DOUBLE) * us / sum(us) OVER (PARTITION BY warehouse_name, span) AS credits FROM used
)
SELECT warehouse_name, FALSE AS idle, query_tag, sum(credits) AS credits, count(DISTINCT query_id) AS queries
FROM shared GROUP BY ALL
UNION ALL
SELECT warehouse_name, TRUE, NULL, CAST(sum(credits_used) AS DOUBLE), 0
FROM metered m
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.warehouse_name = m.warehouse_name AND u.span = m.start_time)
GROUP BY warehouse_name

-- Age of the newest load stamp of raw orders and lines at 2026-07-02 03:00 UTC.
WITH newest AS (
    SELECT 'orders' AS source_name, max(_loaded_at) AS max_loaded_at FROM raw_orders
    UNION ALL
    SELECT 'lineitem', max(_loaded_at) FROM raw_lineitem
),
aged AS (
    SELECT source_name, max_loaded_at,
           epoch_us(TIMESTAMPTZ '2026-07-02 03:00:00+00') - epoch_us(max_loaded_at) AS age_us
    FROM newest
)
SELECT source_name, max_loaded_at, CAST(floor(age_us / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN age_us > 48 * 3600 * 1000000::BIGINT THEN 'error'
            WHEN age_us > 24 * 3600 * 1000000::BIGINT THEN 'warn'
            ELSE 'pass' END AS status
FROM aged

-- Rows the load log says each file loaded against raw rows that carry its name.
WITH logged AS (
    SELECT table_name, file_name, sum(row_count)::BIGINT AS logged_rows
    FROM (SELECT DISTINCT * FROM copy_history WHERE status = 'Loaded')
    GROUP BY 1, 2
),
raw AS (
    SELECT 'ORDERS' AS table_name, _source_file AS file_name, count(*)::BIGINT AS raw_rows
    FROM raw_orders GROUP BY 2
    UNION ALL
    SELECT 'LINEITEM', _source_file, count(*)::BIGINT FROM raw_lineitem GROUP BY 2
)
SELECT coalesce(l.table_name, r.table_name) AS table_name,
       coalesce(l.file_name, r.file_name) AS file_name,
       l.logged_rows, r.raw_rows,
       coalesce(l.logged_rows = r.raw_rows, false) AS matches
FROM logged l FULL OUTER JOIN raw r ON l.table_name = r.table_name AND l.file_name = r.file_name

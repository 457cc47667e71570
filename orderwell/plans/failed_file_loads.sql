-- Loads in the 7 days before 2026-07-02 00:00 UTC with a status other than Loaded.
SELECT table_name, file_name, status, row_count, row_parsed, first_error_message, last_load_time
FROM (SELECT DISTINCT * FROM copy_history
      WHERE last_load_time >= TIMESTAMPTZ '2026-07-02 00:00:00+00' - INTERVAL 168 HOUR
        AND status IS NOT NULL AND status <> 'Loaded')
ORDER BY last_load_time DESC

-- Load log of the ORDERS table in the 24 hours before 2026-07-02 00:00 UTC.
SELECT file_name, status, row_count, row_parsed, first_error_message, last_load_time
FROM (SELECT DISTINCT * FROM copy_history
      WHERE table_name = 'ORDERS'
        AND last_load_time >= TIMESTAMPTZ '2026-07-02 00:00:00+00' - INTERVAL 24 HOUR)

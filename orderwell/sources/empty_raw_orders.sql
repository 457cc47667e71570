-- A freshly created raw orders table: the raw columns and no rows.
SELECT * FROM raw_orders WHERE false

-- Row count of each staging view.
SELECT 'stg_orders' AS view_name, count(*)::BIGINT AS row_count FROM raw_orders
UNION ALL SELECT 'stg_line_items', count(*) FROM raw_lineitem
UNION ALL SELECT 'stg_customers', count(DISTINCT c_custkey) FROM customer_feed
UNION ALL SELECT 'stg_nations', count(*) FROM geo_nations
UNION ALL SELECT 'stg_regions', count(*) FROM geo_regions
UNION ALL SELECT 'stg_parts', count(*) FROM part_catalog
UNION ALL SELECT 'stg_suppliers', count(*) FROM supplier_list

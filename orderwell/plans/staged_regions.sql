SELECT r_regionkey AS region_key, r_name AS region_name FROM geo_regions

-- Staged lines whose discount rate is below 0 or above 0.10.
SELECT * FROM (
    SELECT md5(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR)) AS order_item_key,
           l_orderkey AS order_key, l_linenumber AS line_number, l_partkey AS part_key,
           l_suppkey AS supplier_key, l_quantity AS quantity, l_extendedprice AS extended_price,
           l_discount AS discount_rate, l_tax AS tax_rate, l_returnflag AS return_flag,
           l_linestatus AS line_status, l_shipdate AS ship_date, l_commitdate AS commit_date,
           l_receiptdate AS receipt_date, l_shipmode AS ship_mode, _loaded_at
    FROM raw_lineitem)
WHERE discount_rate < 0 OR discount_rate > 0.10

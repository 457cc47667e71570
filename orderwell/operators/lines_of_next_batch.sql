-- Raw lines whose order key belongs to an order dated on or after 2026-06-01.
SELECT * FROM raw_lineitem
WHERE l_orderkey IN (SELECT o_orderkey FROM raw_orders WHERE o_orderdate >= DATE '2026-06-01')

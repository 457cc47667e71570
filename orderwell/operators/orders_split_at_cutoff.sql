-- Raw orders with a date, tagged 'history' before 2026-06-01 and 'next' from it.
SELECT *, CASE WHEN o_orderdate < DATE '2026-06-01' THEN 'history' ELSE 'next' END AS batch
FROM raw_orders WHERE o_orderdate IS NOT NULL

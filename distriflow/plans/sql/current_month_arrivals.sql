-- Arrivals expected in the cycle month 2026-07 for every planned series: overdue shipments plus firm orders.
SELECT t.distributor_code, t.product_code, coalesce(o.overdue_cases, 0) + coalesce(c.cases, 0) AS arrivals
FROM ({{demand_timeline}}) t
LEFT JOIN ({{overdue_shipments}}) o ON o.distributor_code = t.distributor_code AND o.product_code = t.product_code
LEFT JOIN ({{consolidate_arrivals}}) c
  ON c.distributor_code = t.distributor_code AND c.product_code = t.product_code AND c.arrival_yyyymm = 202607
WHERE t.yyyymm = 202607

-- Ordered and invoiced cases per distributor, current product and arrival month.
SELECT distributor_code, product_code, arrival_yyyymm, coalesce(sum(cases), 0) AS cases
FROM ({{planned_arrivals}}) GROUP BY ALL

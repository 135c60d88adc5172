-- Unconfirmed cases planned to arrive before the cycle of their newest upload, per distributor and product.
SELECT plan_distributor AS distributor_code, plan_product AS product_code, coalesce(sum(cases), 0.0) AS overdue_cases
FROM ({{confirmation_keys}})
WHERE NOT confirmed AND arrival_yyyymm < cycle
GROUP BY ALL

-- Confirmed cases shipped no later than their arrival month per distributor, current product and arrival month.
SELECT plan_distributor AS distributor_code, plan_product AS product_code, arrival_yyyymm,
       coalesce(sum(cases), 0.0) AS cases
FROM ({{confirmation_keys}})
WHERE confirmed AND invoice_yyyymm <= arrival_yyyymm AND arrival_yyyymm IS NOT NULL
GROUP BY ALL

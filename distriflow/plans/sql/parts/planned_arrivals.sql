-- Arrivals on current product codes; rows without a distributor, known product or arrival month drop.
SELECT a.* REPLACE (m.current_code AS product_code)
FROM ({{arrival_rows}}) a JOIN ({{code_map}}) m ON m.code = a.product_code
WHERE a.distributor_code IS NOT NULL AND m.current_code IS NOT NULL AND a.arrival_yyyymm IS NOT NULL

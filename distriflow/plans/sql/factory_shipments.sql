-- Cases leaving the factory per product, plant, customer and shipment month.
SELECT product_code, plant, sold_to_code, ship_yyyymm, coalesce(sum(cases), 0) AS cases
FROM ({{arrival_rows}}) WHERE ship_yyyymm IS NOT NULL GROUP BY ALL

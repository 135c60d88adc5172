-- One row per trimmed SKU: newest row, ties to the smallest description.
SELECT sku, substr(sku, 1, greatest(length(sku) - 3, 0)) || '000' AS product_code, sku_description,
       upper(trim(brand)) AS brand, category, market_segment, tons_per_case,
       CASE WHEN pallet_den <> 0 THEN pallet_num / pallet_den END AS pallet_ratio, load_ts
FROM (
    SELECT * REPLACE (trim(sku) AS sku),
           row_number() OVER (PARTITION BY trim(sku) ORDER BY load_ts DESC, sku_description ASC NULLS LAST) AS rn
    FROM material_master
)
WHERE rn = 1

-- One material row per trimmed SKU (newest, ties to the smallest description), brand normalised.
SELECT sku, upper(trim(brand)) AS brand, category, market_segment, tons_per_case FROM (
    SELECT * REPLACE (trim(sku) AS sku),
           row_number() OVER (PARTITION BY trim(sku) ORDER BY load_ts DESC, sku_description ASC NULLS LAST) AS rn
    FROM material_master)
WHERE rn = 1

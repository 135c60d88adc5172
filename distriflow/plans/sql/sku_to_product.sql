-- Planning product of each ordered (material, plant): the SKU at exempt plants, else its last three characters set to 000.
SELECT material, plant, sku,
       CASE WHEN try_cast(trim(plant) AS INTEGER) IN (5919, 5920, 6900, 6902, 6903, 344, 339, 370) THEN sku
            ELSE substr(sku, 1, greatest(length(sku) - 3, 0)) || '000' END AS product_code
FROM (SELECT DISTINCT material, plant, regexp_replace(material, '^0+(.)', '\1') AS sku FROM order_lines)

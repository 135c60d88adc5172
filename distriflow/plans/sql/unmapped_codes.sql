-- SKUs sold but not in the material master, and reported products in no mapping row; newest row per code.
WITH skus AS (
    SELECT trim(sku) AS code, upper(trim(distributor_code)) AS distributor_code, load_ts FROM sellout_daily
    WHERE trim(sku) NOT IN (SELECT trim(sku) FROM material_master)
),
products AS (
    SELECT trim(product_code) AS code, upper(trim(distributor_code)) AS distributor_code, load_ts FROM sellout_monthly
    WHERE trim(product_code) NOT IN (SELECT trim(old_code) FROM product_codes UNION SELECT trim(new_code) FROM product_codes)
)
SELECT 'sku' AS kind, code, distributor_code, load_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY load_ts DESC, distributor_code ASC) AS rn FROM skus)
WHERE rn = 1
UNION ALL
SELECT 'product', code, distributor_code, load_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY load_ts DESC, distributor_code ASC) AS rn FROM products)
WHERE rn = 1

-- Month-to-date volume per distributor, month, brand, category and geography from the newest load day.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           trim(sku) AS sku, cases_mtd, load_ts, load_day, source_file
    FROM sellout_daily
),
good AS (SELECT * FROM parsed WHERE period BETWEEN 1 AND 12),
unit_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period, load_day) AS m FROM good),
unit AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period, load_day) AS f FROM unit_ts WHERE load_ts = m),
curated AS (SELECT * FROM unit WHERE source_file = f),
newest AS (
    SELECT * FROM (SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku, year, period) AS d FROM curated)
    WHERE load_day = d
),
material AS (
    SELECT sku, upper(trim(brand)) AS brand, category, tons_per_case FROM (
        SELECT * REPLACE (trim(sku) AS sku),
               row_number() OVER (PARTITION BY trim(sku) ORDER BY load_ts DESC, sku_description ASC NULLS LAST) AS rn
        FROM material_master)
    WHERE rn = 1
),
geography AS (
    SELECT DISTINCT upper(trim(distributor_code)) AS distributor_code, country, country_region FROM distributor_master
)
SELECT n.distributor_code, n.year * 100 + n.period AS yyyymm, m.brand, m.category, g.country, g.country_region,
       CAST(round(sum(CAST(coalesce(n.cases_mtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(m.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS sales_volume
FROM newest n JOIN material m ON m.sku = n.sku JOIN geography g ON g.distributor_code = n.distributor_code
GROUP BY ALL

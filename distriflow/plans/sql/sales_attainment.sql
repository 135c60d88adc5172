-- Daily report rows of 2026 as of 2026-07-15: sales, prior month to date, prior month and target per
-- distributor, month, brand (or innovation segment), category and geography, with time gone and run rates.
-- Ratios are rounded half up on their decimal value (a double is first cast to 10 decimals).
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
    SELECT *, year * 100 + period AS yyyymm FROM (
        SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku, year, period) AS d FROM curated)
    WHERE load_day = d
),
prior_mtd_rows AS (
    SELECT * FROM (
        SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku) AS d2 FROM curated
        WHERE year = 2026 AND period = 6 AND load_day <= DATE '2026-06-15')
    WHERE load_day = d2
),
material AS (
    SELECT sku, upper(trim(brand)) AS brand, category, market_segment, tons_per_case FROM (
        SELECT * REPLACE (trim(sku) AS sku),
               row_number() OVER (PARTITION BY trim(sku) ORDER BY load_ts DESC, sku_description ASC NULLS LAST) AS rn
        FROM material_master)
    WHERE rn = 1
),
labels AS (
    SELECT sku, brand, category, tons_per_case, false AS is_overlay FROM material
    UNION ALL
    SELECT sku, upper(market_segment), category, tons_per_case, true FROM material WHERE contains(market_segment, 'Innovation')
),
geography AS (
    SELECT DISTINCT upper(trim(distributor_code)) AS distributor_code, country, country_region FROM distributor_master
),
sales_rows AS (
    SELECT distributor_code, sku, yyyymm, cases_mtd AS sales, NULL::DOUBLE AS prior_mtd, NULL::DOUBLE AS prior_month FROM newest
    UNION ALL
    SELECT distributor_code, sku,
           CASE WHEN yyyymm % 100 = 12 THEN yyyymm + 89 ELSE yyyymm + 1 END, NULL, NULL, cases_mtd
    FROM newest WHERE yyyymm < 202607
    UNION ALL
    SELECT distributor_code, sku, 202607, NULL, cases_mtd, NULL FROM prior_mtd_rows
),
volumes AS (
    SELECT r.distributor_code, r.yyyymm, l.brand, l.category, g.country, g.country_region, l.is_overlay,
           CAST(round(sum(CAST(coalesce(r.sales, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS sales,
           CAST(round(sum(CAST(coalesce(r.prior_mtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_mtd,
           CAST(round(sum(CAST(coalesce(r.prior_month, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_month
    FROM sales_rows r JOIN labels l ON l.sku = r.sku JOIN geography g ON g.distributor_code = r.distributor_code
    GROUP BY ALL
),
targets_parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           upper(trim(brand)) AS brand, cases, load_ts, source_file
    FROM sales_targets
),
targets_good AS (SELECT * FROM targets_parsed WHERE period BETWEEN 1 AND 12),
targets_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period) AS m FROM targets_good),
targets_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period) AS f FROM targets_ts WHERE load_ts = m),
targets_kept AS (
    SELECT distributor_code, year, period, brand, sum(cases) AS cases FROM targets_file WHERE source_file = f GROUP BY ALL
),
with_category AS (SELECT * FROM material WHERE category IS NOT NULL),
category_counts AS (
    SELECT brand AS label, 1 AS rnk, category, count(DISTINCT sku) AS n FROM with_category GROUP BY ALL
    UNION ALL
    SELECT upper(market_segment), 0, category, count(DISTINCT sku) FROM with_category
    WHERE contains(upper(market_segment), 'INNOVATION') GROUP BY ALL
),
dominant AS (
    SELECT label AS brand, category, rnk = 0 AS is_overlay FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY rnk, n DESC, category) AS rn FROM category_counts)
    WHERE rn = 1
),
targets AS (
    SELECT t.distributor_code, t.year * 100 + t.period AS yyyymm, d.brand, d.category, g.country, g.country_region,
           d.is_overlay, coalesce(sum(t.cases), 0.0) AS target
    FROM targets_kept t JOIN dominant d ON d.brand = t.brand JOIN geography g ON g.distributor_code = t.distributor_code
    GROUP BY ALL
),
stacked AS (
    SELECT distributor_code, yyyymm, brand, category, country, country_region, is_overlay, sales, prior_mtd, prior_month,
           NULL::DOUBLE AS target FROM volumes
    UNION ALL
    SELECT distributor_code, yyyymm, brand, category, country, country_region, is_overlay, NULL, NULL, NULL, target FROM targets
),
measures AS (
    SELECT distributor_code, yyyymm, brand, category, country, country_region, is_overlay,
           round(coalesce(sum(target), 0.0), 2) AS target, round(coalesce(sum(sales), 0.0), 2) AS sales_volume,
           round(coalesce(sum(prior_mtd), 0.0), 2) AS prior_mtd_volume, round(coalesce(sum(prior_month), 0.0), 2) AS prior_month_volume,
           CAST(day(last_day(make_date(yyyymm // 100, yyyymm % 100, 1))) AS INTEGER) AS days_in_month
    FROM stacked WHERE yyyymm // 100 = 2026 GROUP BY ALL
),
timed AS (
    SELECT *,
           CAST(CASE WHEN yyyymm < 202607 THEN days_in_month WHEN yyyymm > 202607 THEN 0 ELSE 14 END AS INTEGER) AS days_gone,
           CAST(CASE WHEN yyyymm < 202607 THEN 0 WHEN yyyymm > 202607 THEN days_in_month ELSE days_in_month - 15 END AS INTEGER) AS days_remaining,
           round(greatest(target - sales_volume, 0.0), 2) AS balance_to_go
    FROM measures
)
SELECT distributor_code, yyyymm, brand, category, country, country_region, is_overlay, target, sales_volume,
       prior_mtd_volume, prior_month_volume, days_in_month, days_gone, days_remaining,
       CAST(round(CAST(days_gone / days_in_month AS DECIMAL(38, 10)), 2) AS DOUBLE) AS time_gone,
       CAST(round(CAST(CASE WHEN target = 0 THEN 0.0 ELSE sales_volume / target END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS attainment,
       balance_to_go,
       CAST(round(CAST(CASE WHEN days_remaining = 0 THEN 0.0 ELSE balance_to_go / days_remaining END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS required_run_rate
FROM timed

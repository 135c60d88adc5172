-- Report month 2026-07, plain brands: every level of region > country > category > brand with recomputed ratios.
WITH month_rows AS (SELECT * FROM ({{sales_attainment}}) WHERE yyyymm = 202607 AND NOT is_overlay),
grouped AS (
    SELECT country_region, country, category, brand,
           grouping(country_region) + grouping(country) + grouping(category) + grouping(brand) AS rolled,
           sum(target) AS target, sum(sales_volume) AS sales_volume, sum(prior_month_volume) AS prior_month_volume,
           sum(prior_mtd_volume) AS prior_mtd_volume, sum(required_run_rate) AS required_run_rate
    FROM month_rows
    GROUP BY ROLLUP (country_region, country, category, brand)
)
SELECT ['brand', 'category', 'country', 'region', 'total'][rolled + 1] AS report_level,
       country_region, country, category, brand,
       round(target, 2) AS target, round(sales_volume, 2) AS sales_volume,
       round(prior_month_volume, 2) AS prior_month_volume, round(prior_mtd_volume, 2) AS prior_mtd_volume,
       CAST(round(CAST(CASE WHEN target = 0 THEN 0.0 ELSE 100 * sales_volume / target END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS attainment_pct,
       CAST(round(CAST(greatest(target - sales_volume, 0.0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS balance_to_go,
       round(required_run_rate, 2) AS required_run_rate
FROM grouped

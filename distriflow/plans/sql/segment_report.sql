-- Report month 2026-07, innovation segment rows per country, category and segment.
WITH month_rows AS (SELECT * FROM ({{sales_attainment}}) WHERE yyyymm = 202607 AND is_overlay)
SELECT country, category, brand AS segment,
       round(sum(target), 2) AS target, round(sum(sales_volume), 2) AS sales_volume,
       round(sum(prior_month_volume), 2) AS prior_month_volume, round(sum(prior_mtd_volume), 2) AS prior_mtd_volume,
       round(sum(balance_to_go), 2) AS balance_to_go, min(time_gone) AS time_gone,
       CAST(round(CAST(CASE WHEN sum(target) = 0 THEN 0.0 ELSE 100 * sum(sales_volume) / sum(target) END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS attainment_pct
FROM month_rows
GROUP BY country, category, brand

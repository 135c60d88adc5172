-- Report month 2026-07, plain brands: totals by region, by category, by country and overall.
WITH month_rows AS (SELECT * FROM ({{sales_attainment}}) WHERE yyyymm = 202607 AND NOT is_overlay),
grouped AS (
    SELECT CASE WHEN grouping(country_region) = 0 THEN 'region' WHEN grouping(category) = 0 THEN 'category'
                WHEN grouping(country) = 0 THEN 'country' ELSE 'total' END AS dimension,
           coalesce(CASE WHEN grouping(country_region) = 0 THEN country_region END,
                    CASE WHEN grouping(category) = 0 THEN category END,
                    CASE WHEN grouping(country) = 0 THEN country END) AS group_value,
           sum(target) AS target, sum(sales_volume) AS sales_volume
    FROM month_rows
    GROUP BY GROUPING SETS ((country_region), (category), (country), ())
)
SELECT dimension, group_value, round(target, 2) AS target, round(sales_volume, 2) AS sales_volume,
       CAST(round(CAST(CASE WHEN target = 0 THEN 0.0 ELSE 100 * sales_volume / target END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS attainment_pct,
       CAST(round(CAST(greatest(target - sales_volume, 0.0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS balance_to_go
FROM grouped

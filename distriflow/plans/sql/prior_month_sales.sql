-- Each closed month before 2026-07 (newest load day per distributor, SKU and month) reported under the next month.
WITH newest AS (
    SELECT * FROM (
        SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku, yyyymm) AS d FROM ({{daily_curated}}))
    WHERE load_day = d AND yyyymm < 202607
)
SELECT n.distributor_code, CASE WHEN n.yyyymm % 100 = 12 THEN n.yyyymm + 89 ELSE n.yyyymm + 1 END AS yyyymm,
       l.brand, l.category, g.country, g.country_region,
       CAST(round(sum(CAST(coalesce(n.cases_mtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_month_volume
FROM newest n
JOIN ({{report_labels}}) l ON l.sku = n.sku AND NOT l.is_overlay
JOIN ({{report_geography}}) g ON g.distributor_code = n.distributor_code
GROUP BY ALL

-- June 2026 up to 2026-06-15 (newest load day on or before it per distributor and SKU) reported as 2026-07.
WITH newest AS (
    SELECT * FROM (
        SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku) AS d FROM ({{daily_curated}})
        WHERE yyyymm = 202606 AND load_day <= DATE '2026-06-15')
    WHERE load_day = d
)
SELECT n.distributor_code, 202607 AS yyyymm, l.brand, l.category, g.country, g.country_region,
       CAST(round(sum(CAST(coalesce(n.cases_mtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_mtd_volume
FROM newest n
JOIN ({{report_labels}}) l ON l.sku = n.sku AND NOT l.is_overlay
JOIN ({{report_geography}}) g ON g.distributor_code = n.distributor_code
GROUP BY ALL

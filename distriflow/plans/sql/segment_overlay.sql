-- Innovation SKUs under their segment name: sales, prior month to date and prior month; a missing measure is 0.
WITH curated AS (SELECT * FROM ({{daily_curated}})),
newest AS (
    SELECT * FROM (SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku, yyyymm) AS d FROM curated)
    WHERE load_day = d
),
prior_mtd AS (
    SELECT * FROM (
        SELECT *, max(load_day) OVER (PARTITION BY distributor_code, sku) AS d FROM curated
        WHERE yyyymm = 202606 AND load_day <= DATE '2026-06-15')
    WHERE load_day = d
),
rows AS (
    SELECT distributor_code, sku, yyyymm, cases_mtd AS s, NULL::DOUBLE AS pmtd, NULL::DOUBLE AS pm FROM newest
    UNION ALL
    SELECT distributor_code, sku, 202607, NULL, cases_mtd, NULL FROM prior_mtd
    UNION ALL
    SELECT distributor_code, sku, CASE WHEN yyyymm % 100 = 12 THEN yyyymm + 89 ELSE yyyymm + 1 END, NULL, NULL, cases_mtd
    FROM newest WHERE yyyymm < 202607
)
SELECT r.distributor_code, r.yyyymm, l.brand, l.category, g.country, g.country_region,
       CAST(round(sum(CAST(coalesce(r.s, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS sales_volume,
       CAST(round(sum(CAST(coalesce(r.pmtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_mtd_volume,
       CAST(round(sum(CAST(coalesce(r.pm, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_month_volume
FROM rows r
JOIN ({{report_labels}}) l ON l.sku = r.sku AND l.is_overlay
JOIN ({{report_geography}}) g ON g.distributor_code = r.distributor_code
GROUP BY ALL

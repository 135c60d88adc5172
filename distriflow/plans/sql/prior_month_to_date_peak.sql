-- Largest archived month-to-date quantity of June 2026 up to 2026-06-15 per distributor, SKU and channel, as 2026-07.
WITH peak AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, trim(sku) AS sku, channel, subchannel, max(cases_mtd) AS cases_mtd
    FROM sellout_daily
    WHERE year = 2026 AND try_cast(trim(period) AS INTEGER) = 6 AND load_day <= DATE '2026-06-15'
    GROUP BY ALL
)
SELECT p.distributor_code, 202607 AS yyyymm, l.brand, l.category, g.country, g.country_region,
       CAST(round(sum(CAST(coalesce(p.cases_mtd, 0.0) AS DECIMAL(18, 4)) * CAST(coalesce(l.tons_per_case, 0.0) AS DECIMAL(12, 8))), 2) AS DOUBLE) AS prior_mtd_peak_volume
FROM peak p
JOIN ({{report_labels}}) l ON l.sku = p.sku AND NOT l.is_overlay
JOIN ({{report_geography}}) g ON g.distributor_code = p.distributor_code
GROUP BY ALL

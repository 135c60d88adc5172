-- Cycle 2026-07 demand per distributor with a cycle forecast, current product (one hop, mapping row with a
-- brand) and month: actuals of 2025-01 to 2026-06, then that distributor's newest cycle upload.
WITH monthly_parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           trim(product_code) AS product_code, cases, load_ts, source_file
    FROM sellout_monthly
),
monthly_good AS (SELECT * FROM monthly_parsed WHERE period BETWEEN 1 AND 12),
monthly_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period) AS m FROM monthly_good),
monthly_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period) AS f FROM monthly_ts WHERE load_ts = m),
monthly AS (SELECT * FROM monthly_file WHERE source_file = f),
newest AS (SELECT * FROM ({{latest_forecast}})),
mapping AS (
    SELECT code, current_code, brand FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY priority, current_code, new_description, brand NULLS FIRST) AS rn
        FROM (
            SELECT trim(new_code) AS code, 0 AS priority, trim(new_code) AS current_code, new_description, brand FROM product_codes
            UNION ALL
            SELECT trim(old_code), 1, trim(new_code), new_description, brand FROM product_codes))
    WHERE rn = 1
),
rows AS (
    SELECT distributor_code, product_code, year * 100 + period AS yyyymm, cases FROM monthly
    WHERE year >= 2025 AND year * 100 + period < 202607
      AND distributor_code IN (SELECT distributor_code FROM newest)
    UNION ALL
    SELECT distributor_code, product_code, target_yyyymm, cases FROM newest WHERE target_yyyymm >= 202607
)
SELECT r.distributor_code, m.current_code AS product_code, r.yyyymm,
       CASE WHEN r.yyyymm < 202607 THEN 'actual' ELSE 'forecast' END AS source,
       sum(coalesce(r.cases, 0.0)) AS demand
FROM rows r JOIN mapping m ON m.code = r.product_code
WHERE m.brand IS NOT NULL
GROUP BY ALL

-- Actuals from 2026-01 to 2026-06 plus cycle 2026-07's newest-version forecast from July on, in tons (greatest
-- factor of the reported code among old and new codes), per distributor, reported product and month.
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
forecast AS (SELECT * FROM ({{newest_forecast_versions}})),
factor AS (
    SELECT code, max(tons_per_case) AS f FROM (
        SELECT trim(old_code) AS code, tons_per_case FROM product_codes
        UNION ALL SELECT trim(new_code), tons_per_case FROM product_codes)
    GROUP BY code HAVING max(tons_per_case) IS NOT NULL
),
rows AS (
    SELECT distributor_code, product_code, year * 100 + period AS yyyymm, cases FROM monthly
    WHERE year * 100 + period BETWEEN 202601 AND 202606
    UNION ALL
    SELECT distributor_code, product_code, target, cases FROM forecast WHERE cycle = 202607 AND target >= 202607
)
SELECT r.distributor_code, r.product_code, r.yyyymm, sum(r.cases * x.f) AS tons
FROM rows r JOIN factor x ON x.code = r.product_code
WHERE r.cases IS NOT NULL
GROUP BY ALL

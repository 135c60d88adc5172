-- Current (actuals 2026-01..06 plus cycle 2026-07 forecast) minus prior (cycle 2026-06 from June, cycles 2026-02..05
-- for their own month) demand in tons per distributor, product and month; one-sided rows kept.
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
fc_parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, cycle_year,
           try_cast(regexp_extract(trim(cycle_period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS cycle_period,
           version, trim(product_code) AS product_code,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 1) AS INTEGER) AS target_month,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 2) AS INTEGER) AS target_year,
           cases, load_ts, source_file
    FROM demand_forecast
),
fc_good AS (SELECT * FROM fc_parsed WHERE cycle_period BETWEEN 1 AND 12),
fc_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS m FROM fc_good),
fc_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS f FROM fc_ts WHERE load_ts = m),
fc AS (
    SELECT *, target_year * 100 + target_month AS target, cycle_year * 100 + cycle_period AS cycle
    FROM fc_file WHERE source_file = f AND target_month BETWEEN 1 AND 12
),
version_pick AS (
    SELECT distributor_code, cycle, version FROM (
        SELECT *, row_number() OVER (PARTITION BY distributor_code, cycle ORDER BY newest DESC, version DESC) AS rn
        FROM (SELECT distributor_code, cycle, version, max(load_ts) AS newest FROM fc GROUP BY ALL))
    WHERE rn = 1
),
nv AS (SELECT fc.* FROM fc JOIN version_pick USING (distributor_code, cycle, version)),
factor AS (
    SELECT code, max(tons_per_case) AS f FROM (
        SELECT trim(old_code) AS code, tons_per_case FROM product_codes
        UNION ALL SELECT trim(new_code), tons_per_case FROM product_codes)
    GROUP BY code HAVING max(tons_per_case) IS NOT NULL
),
current_rows AS (
    SELECT distributor_code, product_code, year * 100 + period AS yyyymm, cases FROM monthly
    WHERE year * 100 + period BETWEEN 202601 AND 202606
    UNION ALL
    SELECT distributor_code, product_code, target, cases FROM nv WHERE cycle = 202607 AND target >= 202607
),
prior_rows AS (
    SELECT distributor_code, product_code, target AS yyyymm, cases FROM nv
    WHERE (cycle = 202606 AND target >= 202606) OR (cycle IN (202602, 202603, 202604, 202605) AND target = cycle)
),
cur AS (
    SELECT r.distributor_code, r.product_code, r.yyyymm, sum(r.cases * x.f) AS tons
    FROM current_rows r JOIN factor x ON x.code = r.product_code WHERE r.cases IS NOT NULL GROUP BY ALL
),
pri AS (
    SELECT r.distributor_code, r.product_code, r.yyyymm, sum(r.cases * x.f) AS tons
    FROM prior_rows r JOIN factor x ON x.code = r.product_code WHERE r.cases IS NOT NULL GROUP BY ALL
)
SELECT distributor_code, product_code, yyyymm, coalesce(c.tons, 0.0) AS current_tons, coalesce(p.tons, 0.0) AS prior_tons,
       coalesce(c.tons, 0.0) - coalesce(p.tons, 0.0) AS delta
FROM cur c FULL OUTER JOIN pri p USING (distributor_code, product_code, yyyymm)

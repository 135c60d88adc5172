-- Each distributor's newest forecast upload of cycle 2026-07, summed per version, product and target month.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, cycle_year,
           try_cast(regexp_extract(trim(cycle_period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS cycle_period,
           version, trim(product_code) AS product_code,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 1) AS INTEGER) AS target_month,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 2) AS INTEGER) AS target_year,
           cases, load_ts, source_file
    FROM demand_forecast
),
cycle_rows AS (SELECT * FROM parsed WHERE cycle_year = 2026 AND cycle_period = 7),
newest_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code) AS m FROM cycle_rows),
newest AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code) AS f FROM newest_ts WHERE load_ts = m)
SELECT distributor_code, version, product_code, target_year * 100 + target_month AS target_yyyymm,
       sum(coalesce(cases, 0.0)) AS cases
FROM newest
WHERE source_file = f AND target_month BETWEEN 1 AND 12
GROUP BY ALL

-- Forecast uploads: newest upload per distributor, cycle and version; target month parsed, bad ones left out.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, cycle_year,
           try_cast(regexp_extract(trim(cycle_period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS cycle_period,
           version, trim(product_code) AS product_code, channel, subchannel,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 1) AS INTEGER) AS target_month,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 2) AS INTEGER) AS target_year,
           cases, load_ts, source_file
    FROM demand_forecast
),
good AS (SELECT * FROM parsed WHERE cycle_period BETWEEN 1 AND 12),
newest_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS m FROM good),
newest AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS f FROM newest_ts WHERE load_ts = m)
SELECT distributor_code, cycle_year, cycle_period, version, product_code, channel, subchannel,
       target_year * 100 + target_month AS target_yyyymm, cases, load_ts, source_file
FROM newest WHERE source_file = f AND target_month BETWEEN 1 AND 12

-- Landed forecast rows of the version whose newest upload is the latest in each distributor's cycle
-- (ties: greatest version), with cycle and target month as yyyymm.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, cycle_year,
           try_cast(regexp_extract(trim(cycle_period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS cycle_period,
           version, trim(product_code) AS product_code,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 1) AS INTEGER) AS target_month,
           try_cast(regexp_extract(trim(target_period), '^P([0-9]{1,2})([0-9]{4})$', 2) AS INTEGER) AS target_year,
           cases, load_ts, source_file
    FROM demand_forecast
),
good AS (SELECT * FROM parsed WHERE cycle_period BETWEEN 1 AND 12),
unit_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS m FROM good),
unit_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, cycle_year, cycle_period, version) AS f FROM unit_ts WHERE load_ts = m),
landed AS (
    SELECT *, target_year * 100 + target_month AS target, cycle_year * 100 + cycle_period AS cycle
    FROM unit_file WHERE source_file = f AND target_month BETWEEN 1 AND 12
),
version_pick AS (
    SELECT distributor_code, cycle, version FROM (
        SELECT *, row_number() OVER (PARTITION BY distributor_code, cycle ORDER BY newest DESC, version DESC) AS rn
        FROM (SELECT distributor_code, cycle, version, max(load_ts) AS newest FROM landed GROUP BY ALL))
    WHERE rn = 1
)
SELECT landed.distributor_code, landed.product_code, landed.cycle, landed.target, landed.version, landed.cases
FROM landed JOIN version_pick USING (distributor_code, cycle, version)

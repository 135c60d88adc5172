-- Landed daily snapshots: newest upload per distributor, month and load day, with the month as yyyymm.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           trim(sku) AS sku, channel, subchannel, cases_mtd, load_ts, load_day, source_file
    FROM sellout_daily
),
good AS (SELECT * FROM parsed WHERE period BETWEEN 1 AND 12),
unit_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period, load_day) AS m FROM good),
unit_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period, load_day) AS f FROM unit_ts WHERE load_ts = m)
SELECT distributor_code, year, period, year * 100 + period AS yyyymm, sku, channel, subchannel, cases_mtd, load_ts, load_day
FROM unit_file WHERE source_file = f

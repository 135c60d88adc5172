-- Monthly sell-out: newest upload per distributor month, money parsed from text.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           trim(product_code) AS product_code, brand, channel, subchannel, cases,
           try_cast(replace(trim(gsv), ',', '') AS DECIMAL(18, 2)) AS gsv, load_ts, source_file
    FROM sellout_monthly
),
good AS (SELECT * FROM parsed WHERE period BETWEEN 1 AND 12),
newest_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period) AS m FROM good),
newest AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period) AS f FROM newest_ts WHERE load_ts = m)
SELECT distributor_code, year, period, product_code, brand, channel, subchannel, cases, gsv, load_ts, source_file
FROM newest WHERE source_file = f

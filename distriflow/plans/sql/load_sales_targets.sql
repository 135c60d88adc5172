-- Brand targets: newest upload per distributor month, brands trimmed and upper-cased, cases summed per brand.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           upper(trim(brand)) AS brand, cases, load_ts, source_file
    FROM sales_targets
),
good AS (SELECT * FROM parsed WHERE period BETWEEN 1 AND 12),
newest_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period) AS m FROM good),
newest AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period) AS f FROM newest_ts WHERE load_ts = m)
SELECT distributor_code, year, period, brand, sum(cases) AS cases, max(load_ts) AS load_ts
FROM newest WHERE source_file = f
GROUP BY distributor_code, year, period, brand

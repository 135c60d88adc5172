-- Targets per distributor, month and brand (or segment name), filed under its dominant category.
WITH parsed AS (
    SELECT upper(trim(distributor_code)) AS distributor_code, year,
           try_cast(regexp_extract(trim(period), '^[Pp]?([0-9]{1,2})$', 1) AS INTEGER) AS period,
           upper(trim(brand)) AS brand, cases, load_ts, source_file
    FROM sales_targets
),
good AS (SELECT * FROM parsed WHERE period BETWEEN 1 AND 12),
by_ts AS (SELECT *, max(load_ts) OVER (PARTITION BY distributor_code, year, period) AS m FROM good),
by_file AS (SELECT *, max(source_file) OVER (PARTITION BY distributor_code, year, period) AS f FROM by_ts WHERE load_ts = m),
kept AS (SELECT distributor_code, year, period, brand, sum(cases) AS cases FROM by_file WHERE source_file = f GROUP BY ALL),
with_category AS (SELECT * FROM ({{material_current}}) WHERE category IS NOT NULL),
counts AS (
    SELECT brand AS label, 1 AS rnk, category, count(DISTINCT sku) AS n FROM with_category GROUP BY ALL
    UNION ALL
    SELECT upper(market_segment), 0, category, count(DISTINCT sku) FROM with_category
    WHERE contains(upper(market_segment), 'INNOVATION') GROUP BY ALL
),
dominant AS (
    SELECT label AS brand, category FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY rnk, n DESC, category) AS rn FROM counts)
    WHERE rn = 1
)
SELECT k.distributor_code, k.year * 100 + k.period AS yyyymm, d.brand, d.category, g.country, g.country_region,
       coalesce(sum(k.cases), 0.0) AS target
FROM kept k JOIN dominant d ON d.brand = k.brand JOIN ({{report_geography}}) g ON g.distributor_code = k.distributor_code
GROUP BY ALL

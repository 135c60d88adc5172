-- Each reported product code with its current code (one hop; current codes win; smallest successor) and total cases.
WITH candidates AS (
    SELECT trim(new_code) AS code, 0 AS priority, trim(new_code) AS current_code FROM product_codes
    UNION ALL
    SELECT trim(old_code), 1, trim(new_code) FROM product_codes
),
mapping AS (
    SELECT code,
           coalesce(min(current_code) FILTER (WHERE priority = 0), min(current_code) FILTER (WHERE priority = 1)) AS current_code
    FROM candidates GROUP BY code
),
reported AS (
    SELECT trim(product_code) AS product_code, sum(coalesce(cases, 0.0)) AS cases FROM sellout_monthly GROUP BY 1
)
SELECT r.product_code, m.current_code, r.cases
FROM reported r LEFT JOIN mapping m ON m.code = r.product_code

-- One-hop code map: a current code stays, an old code becomes its smallest successor; with the mapping row's brand.
SELECT code, current_code, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY priority, current_code, new_description, brand NULLS FIRST) AS rn
    FROM (
        SELECT trim(new_code) AS code, 0 AS priority, trim(new_code) AS current_code, new_description, brand FROM product_codes
        UNION ALL
        SELECT trim(old_code), 1, trim(new_code), new_description, brand FROM product_codes))
WHERE rn = 1

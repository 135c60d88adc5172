-- Old and new codes, each with its mapping row's current code, description and factor; identical rows once.
SELECT DISTINCT trim(old_code) AS code, new_code, new_description, tons_per_case FROM product_codes
UNION
SELECT DISTINCT trim(new_code) AS code, new_code, new_description, tons_per_case FROM product_codes

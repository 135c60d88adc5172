-- Newest confirmation lines with the distributor of their bill-to and their current planning product.
SELECT l.*, c.distributor_code AS plan_distributor, m.current_code AS plan_product
FROM ({{split_confirmations}}) l
JOIN (SELECT sold_to_code, upper(trim(distributor_code)) AS distributor_code FROM distributor_master) c
  ON c.sold_to_code = l.bill_to_code
JOIN ({{code_map}}) m
  ON m.code = CASE WHEN l.plant IN (5919, 5920, 6900, 6902, 6903, 344, 339, 370) THEN l.material
                   ELSE substr(l.material, 1, greatest(length(l.material) - 3, 0)) || '000' END

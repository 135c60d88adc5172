-- Confirmation rows on a known (sold-to, plant) lane, booked in the month before their upload cycle.
WITH lanes AS (
    SELECT DISTINCT sold_to_code, lane.plant AS plant
    FROM (SELECT sold_to_code, unnest(lanes) AS lane FROM distributor_master)
    WHERE lane.plant IS NOT NULL
),
typed AS (
    SELECT trim(sales_document) AS sales_document, billing_doc, trim(material) AS material,
           try_cast(trim(bill_to) AS BIGINT) AS bill_to_code, try_cast(trim(plant) AS INTEGER) AS plant, cases,
           try_cast(trim(cycle) AS INTEGER) AS cycle, load_ts
    FROM shipment_confirmations
)
SELECT t.sales_document, t.billing_doc, t.material, t.bill_to_code, t.plant, t.cases, t.cycle,
       CASE WHEN t.cycle % 100 = 1 THEN t.cycle - 89 ELSE t.cycle - 1 END AS booked_yyyymm, t.load_ts
FROM typed t
WHERE EXISTS (SELECT 1 FROM lanes l WHERE l.sold_to_code = t.bill_to_code AND l.plant = t.plant)

-- Newest state of each shipment line (sales document, billing document, material), flagged confirmed or not.
SELECT sales_document, billing_doc, material, upper(trim(distributor_code)) AS distributor_code,
       try_cast(trim(bill_to) AS BIGINT) AS bill_to_code, try_cast(trim(plant) AS INTEGER) AS plant, cases,
       year(try_strptime(trim(invoice_date), '%d.%m.%Y')) * 100 + month(try_strptime(trim(invoice_date), '%d.%m.%Y')) AS invoice_yyyymm,
       try_cast(trim(planned_arrival_year) AS INTEGER) * 100 + try_cast(trim(planned_arrival_period) AS INTEGER) AS arrival_yyyymm,
       try_cast(trim(cycle) AS INTEGER) AS cycle,
       coalesce(upper(trim(arrived)) IN ('Y', 'YES'), false) AS confirmed, load_ts
FROM (
    SELECT * REPLACE (trim(sales_document) AS sales_document, trim(material) AS material),
           row_number() OVER (PARTITION BY trim(sales_document), billing_doc, trim(material)
                              ORDER BY load_ts DESC, cases DESC NULLS LAST) AS rn
    FROM shipment_confirmations
)
WHERE rn = 1

-- Distributor of each bill-to code and whether any confirmation wrote the same distributor.
WITH pairs AS (
    SELECT DISTINCT trim(bill_to) AS bill_to, upper(trim(distributor_code)) AS written FROM shipment_confirmations
),
resolved AS (
    SELECT p.bill_to, upper(trim(d.distributor_code)) AS resolved_code, p.written
    FROM pairs p LEFT JOIN distributor_master d ON d.sold_to_code = try_cast(p.bill_to AS BIGINT)
)
SELECT bill_to, max(resolved_code) AS resolved_code, coalesce(bool_or(written = resolved_code), false) AS matches_upload
FROM resolved GROUP BY bill_to

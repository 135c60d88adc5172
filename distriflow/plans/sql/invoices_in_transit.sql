-- Current valid invoice lines billed on or after 160 days before 2026-07-01, on a lane, not yet confirmed.
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_no, invoice_line ORDER BY load_ts DESC, seq_no DESC) AS rn
        FROM invoice_lines)
    WHERE rn = 1
),
lanes AS (
    SELECT sold_to_code, lane.plant AS plant, max(upper(trim(distributor_code))) AS distributor_code,
           max(lane.transit_months) AS transit_months
    FROM (SELECT sold_to_code, distributor_code, unnest(lanes) AS lane FROM distributor_master)
    WHERE lane.plant IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT l.*, la.sold_to_code, la.distributor_code, la.plant AS lane_plant, la.transit_months
    FROM lines l
    JOIN lanes la
      ON la.sold_to_code = try_cast(regexp_replace(trim(l.sold_to), '^0+(.)', '\1') AS BIGINT)
     AND la.plant = try_cast(trim(l.plant) AS INTEGER)
    WHERE l.doc_category IS NOT NULL AND l.doc_category NOT IN ('O', 'P', 'U')
      AND l.billed_on >= DATE '2026-07-01' - INTERVAL 160 DAY
      AND NOT EXISTS (
          SELECT 1 FROM shipment_confirmations c WHERE c.billing_doc = try_cast(trim(l.invoice_no) AS BIGINT))
)
SELECT invoice_no, invoice_line, order_no, sold_to_code, distributor_code, lane_plant AS plant,
       trim(product_code) AS product_code, cases, billed_on, transit_months,
       CAST(((year(billed_on) * 12 + month(billed_on) - 1 + transit_months) // 12) * 100
            + (year(billed_on) * 12 + month(billed_on) - 1 + transit_months) % 12 + 1 AS INTEGER) AS arrival_yyyymm
FROM kept

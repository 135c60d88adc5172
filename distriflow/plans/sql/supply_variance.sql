-- Ordered against invoiced cases per country, product and month.
WITH movements AS (
    SELECT h.sold_to, h.requested_on AS day, s.product_code, l.cases AS ordered, 0 AS shipped
    FROM ({{current_order_lines}}) l
    JOIN ({{sku_to_product}}) s ON s.material = l.material AND s.plant IS NOT DISTINCT FROM l.plant
    JOIN (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY load_ts DESC, seq_no DESC) = 1) h
      ON h.order_no = l.order_no
    WHERE coalesce(trim(l.reject_code), '') = '' AND l.cancel_flag <> 'r' AND l.order_type <> 'G2'
    UNION ALL
    SELECT sold_to, billed_on, trim(product_code), 0, cases FROM (
        SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY invoice_no, invoice_line ORDER BY load_ts DESC, seq_no DESC) = 1)
    WHERE doc_category NOT IN ('O', 'P', 'U')
)
SELECT d.country, m.product_code, year(m.day) * 100 + month(m.day) AS yyyymm, coalesce(sum(m.ordered), 0) AS ordered,
       coalesce(sum(m.shipped), 0) AS shipped, coalesce(sum(m.ordered), 0) - coalesce(sum(m.shipped), 0) AS variance
FROM movements m JOIN distributor_master d ON d.sold_to_code = try_cast(trim(m.sold_to) AS BIGINT)
WHERE m.day IS NOT NULL GROUP BY ALL

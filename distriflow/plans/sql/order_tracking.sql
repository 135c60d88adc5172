-- Cases ordered, invoiced, arrived and still open of every valid order line, with overdue lines marked.
WITH headers AS (
    SELECT order_no, requested_on, try_cast(trim(sold_to) AS BIGINT) AS sold_to_code FROM (
        SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY load_ts DESC, seq_no DESC) AS rn FROM order_headers)
    WHERE rn = 1
),
invoices AS (
    SELECT i.order_no, i.order_line, coalesce(i.cases, 0) AS cases,
           EXISTS (SELECT 1 FROM ({{split_confirmations}}) c
                   WHERE c.confirmed AND c.billing_doc = try_cast(i.invoice_no AS BIGINT) AND c.material = ltrim(i.material, '0')) AS arrived
    FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no, invoice_line ORDER BY load_ts DESC, seq_no DESC) AS rn FROM invoice_lines) i
    WHERE i.rn = 1 AND i.doc_category NOT IN ('O', 'P', 'U')
),
invoiced AS (
    SELECT order_no, order_line, sum(cases) AS cases, coalesce(sum(cases) FILTER (WHERE arrived), 0) AS arrived_cases
    FROM invoices GROUP BY order_no, order_line
)
SELECT l.order_no, l.line_no, upper(trim(d.distributor_code)) AS distributor_code, h.requested_on,
       coalesce(l.cases, 0) AS ordered_cases, coalesce(i.cases, 0) AS invoiced_cases, coalesce(i.arrived_cases, 0) AS arrived_cases,
       greatest(coalesce(l.cases, 0) - coalesce(i.cases, 0), 0) AS open_cases,
       coalesce(coalesce(l.cases, 0) > coalesce(i.cases, 0) AND h.requested_on < DATE '2026-07-15', false) AS overdue
FROM ({{current_order_lines}}) l
LEFT JOIN headers h ON h.order_no = l.order_no
LEFT JOIN distributor_master d ON d.sold_to_code = h.sold_to_code
LEFT JOIN invoiced i ON i.order_no = l.order_no AND i.order_line = l.line_no
WHERE coalesce(trim(l.reject_code), '') = '' AND l.cancel_flag <> 'r' AND l.order_type <> 'G2'

-- Every current valid invoice line with the sales organisation of its order and its distributor and country.
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_no, invoice_line ORDER BY load_ts DESC, seq_no DESC) AS rn
        FROM invoice_lines)
    WHERE rn = 1 AND doc_category IS NOT NULL AND doc_category NOT IN ('O', 'P', 'U')
),
headers AS (
    SELECT order_no, sales_org FROM (
        SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY load_ts DESC, seq_no DESC) AS rn FROM order_headers)
    WHERE rn = 1
)
SELECT h.sales_org, l.invoice_no, l.invoice_line, l.order_no, upper(trim(d.distributor_code)) AS distributor_code,
       d.country, l.plant, trim(l.product_code) AS product_code, regexp_replace(l.material, '^0+(.)', '\1') AS material,
       l.billed_on, year(l.billed_on) * 100 + month(l.billed_on) AS billed_yyyymm, l.cases
FROM lines l
LEFT JOIN headers h ON h.order_no = l.order_no
LEFT JOIN distributor_master d ON d.sold_to_code = try_cast(regexp_replace(trim(l.sold_to), '^0+(.)', '\1') AS BIGINT)

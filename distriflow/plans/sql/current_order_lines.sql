-- Current version of each order line (newest load, then highest sequence) with its number of change rows.
SELECT order_no, line_no, material, plant, cases, reject_code, cancel_flag, order_type, load_ts, seq_no, versions
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY order_no, line_no ORDER BY load_ts DESC, seq_no DESC) AS rn,
           count(*) OVER (PARTITION BY order_no, line_no) AS versions
    FROM order_lines
)
WHERE rn = 1

-- Current, valid, uninvoiced order lines of orders created on or after 160 days before 2026-07-01, on a supply lane.
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_no, line_no ORDER BY load_ts DESC, seq_no DESC) AS rn
        FROM order_lines)
    WHERE rn = 1
),
headers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY load_ts DESC, seq_no DESC) AS rn
        FROM order_headers)
    WHERE rn = 1
),
lanes AS (
    SELECT sold_to_code, lane.plant AS plant, max(upper(trim(distributor_code))) AS distributor_code,
           max(lane.transit_days) AS transit_days
    FROM (SELECT sold_to_code, distributor_code, unnest(lanes) AS lane FROM distributor_master)
    WHERE lane.plant IS NOT NULL
    GROUP BY ALL
),
material AS (
    SELECT sku, CASE WHEN pallet_den <> 0 THEN pallet_num / pallet_den END AS pallet_ratio FROM (
        SELECT * REPLACE (trim(sku) AS sku),
               row_number() OVER (PARTITION BY trim(sku) ORDER BY load_ts DESC, sku_description ASC NULLS LAST) AS rn
        FROM material_master)
    WHERE rn = 1
)
SELECT l.order_no, l.line_no, la.sold_to_code, la.distributor_code, la.plant,
       regexp_replace(l.material, '^0+(.)', '\1') AS sku, l.cases,
       round(m.pallet_ratio * l.pallet_base_qty) AS pallets, h.requested_on,
       CAST(h.requested_on - la.transit_days AS DATE) AS ship_date
FROM lines l
JOIN headers h USING (order_no)
JOIN lanes la
  ON la.sold_to_code = try_cast(regexp_replace(trim(h.sold_to), '^0+(.)', '\1') AS BIGINT)
 AND la.plant = try_cast(trim(l.plant) AS INTEGER)
LEFT JOIN material m ON m.sku = regexp_replace(l.material, '^0+(.)', '\1')
WHERE coalesce(trim(l.reject_code), '') = '' AND l.cancel_flag <> 'r' AND l.order_type <> 'G2'
  AND h.created_on >= DATE '2026-07-01' - INTERVAL 160 DAY
  AND l.order_no NOT IN (SELECT order_no FROM invoice_lines)

-- Open orders with the sales organisation of the order and the planned ship month.
SELECT h.sales_org, o.order_no, o.line_no, o.distributor_code, o.plant, o.sku, o.cases, o.pallets, o.requested_on, o.ship_date,
       year(o.ship_date) * 100 + month(o.ship_date) AS ship_yyyymm
FROM ({{open_orders}}) o
JOIN (SELECT order_no, arg_max(struct_pack(org := sales_org), (load_ts, seq_no)).org AS sales_org FROM order_headers GROUP BY order_no) h
  ON h.order_no = o.order_no

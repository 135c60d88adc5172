-- Open orders and in-transit invoices in one layout, with the months in which each leaves the factory and arrives.
SELECT DISTINCT 'order' AS kind, o.order_no AS doc_no, o.line_no, o.sold_to_code, o.distributor_code, o.plant,
       CASE WHEN o.plant IN (5919, 5920, 6900, 6902, 6903, 344, 339, 370) THEN o.sku
            ELSE substr(o.sku, 1, greatest(length(o.sku) - 3, 0)) || '000' END AS product_code,
       'P+' || t.transit_months AS transit, o.cases,
       year(o.requested_on) * 100 + month(o.requested_on) AS arrival_yyyymm,
       year(o.ship_date) * 100 + month(o.ship_date) AS ship_yyyymm
FROM ({{open_orders}}) o
JOIN (SELECT sold_to_code, lane.plant AS plant, max(lane.transit_months) AS transit_months
      FROM (SELECT sold_to_code, unnest(lanes) AS lane FROM distributor_master) GROUP BY ALL) t
  ON t.sold_to_code = o.sold_to_code AND t.plant = o.plant
UNION ALL
SELECT DISTINCT 'invoice', invoice_no, invoice_line, sold_to_code, distributor_code, plant, product_code, 'P+' || transit_months, cases,
       arrival_yyyymm, year(billed_on) * 100 + month(billed_on)
FROM ({{invoices_in_transit}})

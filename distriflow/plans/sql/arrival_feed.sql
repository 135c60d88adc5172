-- Open orders and in-transit invoices in one layout with planning product, transit and arrival month.
SELECT DISTINCT kind, doc_no, line_no, sold_to_code, distributor_code, plant, product_code, transit, cases, arrival_yyyymm
FROM ({{arrival_rows}})

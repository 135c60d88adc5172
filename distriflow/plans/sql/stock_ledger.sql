-- Demand rows of cycle 2026-07 with counted opening stock (current codes) and confirmed arrivals attached.
WITH stock AS (
    SELECT s.distributor_code, m.current_code AS product_code, s.year * 100 + s.period AS yyyymm,
           sum(coalesce(s.cases, 0.0)) AS opening_stock
    FROM ({{load_stock_counts}}) s JOIN ({{code_map}}) m ON m.code = s.product_code
    GROUP BY ALL
)
SELECT t.distributor_code, t.product_code, t.yyyymm, t.demand, s.opening_stock, a.cases AS arrivals,
       NULL::DOUBLE AS adjustment
FROM ({{demand_timeline}}) t
LEFT JOIN stock s ON s.distributor_code = t.distributor_code AND s.product_code = t.product_code AND s.yyyymm = t.yyyymm
LEFT JOIN ({{confirmed_arrivals}}) a
  ON a.distributor_code = t.distributor_code AND a.product_code = t.product_code AND a.arrival_yyyymm = t.yyyymm

-- Last month covered by firm orders: the latest arrival over all transit times that the product's rows carry.
SELECT p.distributor_code, p.product_code, max(t.latest) AS firm_horizon_yyyymm
FROM ({{planned_arrivals}}) p
JOIN (SELECT distributor_code, transit, max(arrival_yyyymm) AS latest FROM ({{planned_arrivals}}) GROUP BY ALL) t
  ON t.distributor_code = p.distributor_code AND t.transit IS NOT DISTINCT FROM p.transit
GROUP BY ALL

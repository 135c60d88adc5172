-- Firm-order horizon of every plan row from 2026-07 on; series without one take the distributor's greatest, else 0.
SELECT t.distributor_code, t.product_code, t.yyyymm,
       coalesce(f.firm_horizon_yyyymm, max(f.firm_horizon_yyyymm) OVER (PARTITION BY t.distributor_code), 0) AS horizon
FROM ({{demand_timeline}}) t
LEFT JOIN ({{firm_order_horizon}}) f ON f.distributor_code = t.distributor_code AND f.product_code = t.product_code
WHERE t.yyyymm >= 202607

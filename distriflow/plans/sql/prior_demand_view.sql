-- Cycle 2026-06's forecast from June on plus cycles 2026-02 to 2026-05 for their own month, in tons.
WITH forecast AS (SELECT * FROM ({{newest_forecast_versions}})),
factor AS (
    SELECT code, max(tons_per_case) AS f FROM (
        SELECT trim(old_code) AS code, tons_per_case FROM product_codes
        UNION ALL SELECT trim(new_code), tons_per_case FROM product_codes)
    GROUP BY code HAVING max(tons_per_case) IS NOT NULL
),
rows AS (
    SELECT distributor_code, product_code, target AS yyyymm, cases FROM forecast
    WHERE (cycle = 202606 AND target >= 202606) OR (cycle IN (202602, 202603, 202604, 202605) AND target = cycle)
)
SELECT r.distributor_code, r.product_code, r.yyyymm, sum(r.cases * x.f) AS tons
FROM rows r JOIN factor x ON x.code = r.product_code
WHERE r.cases IS NOT NULL
GROUP BY ALL

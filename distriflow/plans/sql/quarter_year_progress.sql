-- Quarter and year target, achieved to date, percent to go and remaining days per daily report row.
WITH rows AS (
    SELECT *, (yyyymm % 100 - 1) // 3 + 1 AS quarter FROM ({{sales_attainment}})
),
sums AS (
    SELECT *,
           sum(target) OVER q AS q_target,
           sum(sales_volume) OVER (PARTITION BY distributor_code, brand, category, country, country_region, is_overlay, quarter
                                   ORDER BY yyyymm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q_done,
           sum(target - sales_volume) OVER q AS q_gap,
           sum(days_remaining) OVER q AS q_days,
           sum(target) OVER y AS y_target,
           sum(sales_volume) OVER (PARTITION BY distributor_code, brand, category, country, country_region, is_overlay
                                   ORDER BY yyyymm ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_done,
           sum(target - sales_volume) OVER y AS y_gap,
           sum(days_remaining) OVER y AS y_days
    FROM rows
    WINDOW q AS (PARTITION BY distributor_code, brand, category, country, country_region, is_overlay, quarter),
           y AS (PARTITION BY distributor_code, brand, category, country, country_region, is_overlay)
)
SELECT distributor_code, yyyymm, brand, category, country, country_region, is_overlay,
       round(q_target, 2) AS quarter_target, round(q_done, 2) AS qtd_achieved,
       CAST(round(CAST(CASE WHEN q_target = 0 THEN NULL ELSE 100 * q_gap / q_target END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS q_pct_to_go,
       CAST(q_days AS BIGINT) AS q_remaining_days,
       round(y_target, 2) AS year_target, round(y_done, 2) AS ytd_achieved,
       CAST(round(CAST(CASE WHEN y_target = 0 THEN NULL ELSE 100 * y_gap / y_target END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS y_pct_to_go,
       CAST(y_days AS BIGINT) AS y_remaining_days
FROM sums

-- Feed of each uploaded file name; patterns are tested in order and the last match wins.
SELECT source_file,
       CASE WHEN contains(source_file, 'FORECAST') THEN 'forecast'
            WHEN contains(source_file, 'STOCK') THEN 'stock'
            WHEN contains(source_file, 'TARGETS') THEN 'target'
            WHEN contains(source_file, 'DAILY_SELLOUT') THEN 'daily'
            WHEN contains(source_file, 'MONTHLY_SELLOUT') THEN 'actuals' END AS feed
FROM (
    SELECT source_file FROM sellout_daily UNION SELECT source_file FROM sellout_monthly
    UNION SELECT source_file FROM demand_forecast UNION SELECT source_file FROM stock_counts
    UNION SELECT source_file FROM sales_targets
)

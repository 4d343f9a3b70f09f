WITH scenarios(scenario, sales) AS (
    SELECT 'keep', coalesce(sum(amount), 0) FROM all_lines WHERE order_date LIKE '%/2009'
    UNION ALL
    SELECT 'deduplicate', coalesce(sum(amount), 0) FROM all_lines
    WHERE order_date LIKE '%/2009' AND record_no IN (SELECT record_no FROM copy_groups)
)
SELECT *, round_even(100 * sales / nullif(forecast, 0), 0) / 100 AS times_forecast
FROM (SELECT *, (SELECT coalesce(sum(forecast), 0) FROM all_forecast WHERE year = 2009) AS forecast
      FROM scenarios)

SELECT *, coalesce(sales, 0) - forecast AS variance, variance / nullif(forecast, 0) AS variance_ratio
FROM (SELECT 2009 AS year,
             (SELECT sum(amount) FROM valid_lines WHERE year = 2009) AS sales,
             (SELECT sum(forecast) FROM forecast_cells WHERE year = 2009) AS forecast)

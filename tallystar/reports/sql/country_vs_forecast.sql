SELECT *, coalesce(sales, 0) - forecast AS variance, variance / nullif(forecast, 0) AS variance_ratio,
       forecast < sales_py AS target_below_py
FROM (SELECT country_region, sum(amount) FILTER (year = 2009) AS sales,
             sum(amount) FILTER (year = 2008) AS sales_py
      FROM valid_lines WHERE year IN (2008, 2009) GROUP BY ALL)
FULL JOIN (SELECT country_region, sum(forecast) AS forecast FROM forecast_cells WHERE year = 2009 GROUP BY ALL)
  USING (country_region)

SELECT year, country_region, coalesce(lines, 0) AS order_lines, coalesce(bought, 0) AS sales,
       last_order_date, forecast, sales / nullif(forecast, 0) AS attainment
FROM (SELECT year, country_region, count(*) AS lines, sum(amount) AS bought, max(order_day) AS last_order_date
      FROM valid_lines GROUP BY ALL)
FULL JOIN (SELECT year, country_region, sum(forecast) AS forecast FROM forecast_cells GROUP BY ALL)
  USING (year, country_region)

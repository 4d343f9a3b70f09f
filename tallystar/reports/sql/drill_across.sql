SELECT year, country_region, brand, sales, forecast, coalesce(sales, 0) - forecast AS variance,
       variance / nullif(forecast, 0) AS variance_ratio
FROM (SELECT year, country_region, brand, sum(amount) AS sales FROM sold GROUP BY ALL)
FULL JOIN forecast_cells USING (year, country_region, brand)

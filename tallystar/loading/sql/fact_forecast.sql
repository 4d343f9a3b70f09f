SELECT row_number() OVER (ORDER BY year, country_region, brand) AS forecast_key,
       year, country_region, brand, forecast AS forecast_amount
FROM forecast_cells

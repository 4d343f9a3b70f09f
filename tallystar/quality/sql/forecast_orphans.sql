SELECT year, country_region, brand, forecast AS forecast_amount,
       unknown_year, unknown_country, unknown_brand
FROM judged_cells WHERE unknown_year OR unknown_country OR unknown_brand

SELECT count(*) AS row_count,
       (SELECT coalesce(string_agg(forecast_year, ',' ORDER BY forecast_year), '')
        FROM (SELECT DISTINCT forecast_year FROM forecast_extract)) AS forecast_years,
       count(DISTINCT country_region) AS countries, count(DISTINCT brand) AS brands,
       coalesce(sum(forecast), 0) AS total_forecast
FROM forecast_extract

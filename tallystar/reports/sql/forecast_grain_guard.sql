WITH lines AS (FROM valid_lines WHERE year = 2009), levels AS (
    SELECT 'country' AS grain, country_region, NULL::VARCHAR AS state_province, NULL::INT AS month_number,
           sales, forecast
    FROM (SELECT country_region, sum(amount) AS sales FROM lines GROUP BY ALL)
    FULL JOIN (SELECT country_region, sum(forecast) AS forecast FROM forecast_cells WHERE year = 2009
               GROUP BY ALL) USING (country_region)
    UNION ALL SELECT 'state', country_region, state_province, NULL, sum(amount), NULL FROM lines GROUP BY ALL
    UNION ALL SELECT 'month', country_region, NULL, month_number, sum(amount), NULL FROM lines GROUP BY ALL
)
SELECT *, coalesce(sales, 0) - forecast AS variance, variance / nullif(forecast, 0) AS variance_ratio
FROM levels

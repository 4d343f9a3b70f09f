WITH subtotals AS (
    SELECT year, country_region, brand, sum(sales) AS sales, sum(forecast) AS forecast
    FROM (FROM (SELECT year, country_region, brand, sum(amount) AS sales FROM sold GROUP BY ALL)
          FULL JOIN forecast_cells USING (year, country_region, brand))
    WHERE year IN (SELECT year FROM calendar_years)
    GROUP BY CUBE (year, country_region, brand)
    HAVING grouping(year, country_region, brand) > 0 AND count(*) > 0
)
SELECT *, coalesce(sales, 0) - forecast AS variance,
       CASE WHEN year IS NOT NULL OR (SELECT count(*) FROM calendar_years) = 1
            THEN variance / nullif(forecast, 0) END AS variance_ratio
FROM subtotals

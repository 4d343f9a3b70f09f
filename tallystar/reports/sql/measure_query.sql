WITH own AS (
    SELECT year, country_region, brand, sum(amount) AS sales, sum(quantity)::BIGINT AS units,
           count(*) AS lines, count(DISTINCT customer_key) AS buyers
    FROM sold GROUP BY ALL
)
SELECT year, country_region, brand, sales, units, coalesce(lines, 0) AS order_lines,
       coalesce(buyers, 0) AS customers, sales_py,
       IF(coalesce(sales, sales_py) IS NULL, NULL, coalesce(sales, 0) - coalesce(sales_py, 0)) AS yoy,
       yoy / sales_py AS yoy_ratio,
       sales / sum(sales) OVER (PARTITION BY year, country_region) AS sales_share,
       forecast, coalesce(sales, 0) - forecast AS variance, variance / nullif(forecast, 0) AS variance_ratio
FROM own
FULL JOIN (SELECT year + 1 AS year, country_region, brand, sales AS sales_py FROM own)
  USING (year, country_region, brand)
FULL JOIN forecast_cells USING (year, country_region, brand)
WHERE year IN (SELECT year FROM calendar_years)

WITH years AS (SELECT customer_key, year, sum(amount) AS sales FROM valid_lines GROUP BY ALL)
SELECT *, coalesce(sales, 0) - coalesce(sales_py, 0) AS yoy, yoy / sales_py AS yoy_ratio
FROM years
FULL JOIN (SELECT customer_key, year + 1 AS year, sales AS sales_py FROM years) USING (customer_key, year)
WHERE year IN (SELECT year FROM calendar_years)

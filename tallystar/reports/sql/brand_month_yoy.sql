WITH months AS (SELECT brand, year, month_number, sum(amount) AS sales FROM sold GROUP BY ALL)
SELECT *, coalesce(sales, 0) - coalesce(sales_py, 0) AS yoy, yoy / sales_py AS yoy_ratio
FROM months
FULL JOIN (SELECT brand, year + 1 AS year, month_number, sales AS sales_py FROM months)
  USING (brand, year, month_number)
WHERE year IN (SELECT year FROM calendar_years)

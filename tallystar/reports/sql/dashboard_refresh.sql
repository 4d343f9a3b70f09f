WITH lines AS (FROM sold WHERE year = 2009), planned AS (FROM forecast_cells WHERE year = 2009)
SELECT 'kpi' AS visual, 'all' AS item, sum(amount) AS sales,
       (SELECT sum(forecast) FROM planned) AS comparison
FROM lines
UNION ALL
SELECT 'trend', month_number::VARCHAR, sum(amount) FILTER (year = 2009), sum(amount) FILTER (year = 2008)
FROM range(1, 13) AS months(month_number) LEFT JOIN valid_lines USING (month_number) GROUP BY ALL
UNION ALL
SELECT 'brand', brand, sales, forecast
FROM (SELECT brand, sum(amount) AS sales FROM lines GROUP BY ALL)
FULL JOIN (SELECT brand, sum(forecast) AS forecast FROM planned GROUP BY ALL) USING (brand)
UNION ALL
SELECT 'product', product_key::VARCHAR, sum(amount), sum(sum(amount)) OVER ()
FROM lines GROUP BY product_key QUALIFY row_number() OVER (ORDER BY sum(amount) DESC, product_key) <= 10
UNION ALL
SELECT 'customer', customer_key::VARCHAR, sum(amount), sum(sum(amount)) OVER ()
FROM lines GROUP BY customer_key QUALIFY row_number() OVER (ORDER BY sum(amount) DESC, customer_key) <= 10

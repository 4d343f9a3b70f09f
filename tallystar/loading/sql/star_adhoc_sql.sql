SELECT year, brand, coalesce(product_count, 0) AS products, sales, forecast
FROM (SELECT year, brand, count(DISTINCT product_key) AS product_count, sum(amount) AS sales FROM sold GROUP BY ALL)
FULL JOIN (SELECT year, brand, sum(forecast) AS forecast FROM judged_cells
           WHERE NOT (unknown_year OR unknown_country OR unknown_brand) GROUP BY ALL) USING (year, brand)

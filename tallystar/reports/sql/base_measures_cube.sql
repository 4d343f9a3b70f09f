SELECT year, country_region, brand, sum(amount) AS sales, sum(quantity)::BIGINT AS units,
       count(*) AS order_lines, count(DISTINCT customer_key) AS customers
FROM sold GROUP BY CUBE (year, country_region, brand) HAVING count(*) > 0

SELECT *, sum(sales) OVER (PARTITION BY year, country_region) AS all_products_sales,
       sales / all_products_sales AS sales_share
FROM (SELECT year, country_region, product_key, category, sum(amount) AS sales FROM sold GROUP BY ALL)

SELECT customer_key, row_number() OVER ranking AS sales_rank, sales,
       sum(sales) OVER ranking AS running_sales, running_sales / sum(sales) OVER () AS running_share
FROM (SELECT customer_key, sum(amount) AS sales FROM valid_lines WHERE year = 2009 GROUP BY ALL)
WINDOW ranking AS (ORDER BY sales DESC, customer_key)

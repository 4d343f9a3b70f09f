SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY sales DESC, product_key)::INT AS sales_rank,
       product_key, product_name, sales, sales / sum(sales) OVER (PARTITION BY view_id) AS sales_share
FROM (SELECT view_id, product_key, product_name, sum(amount) AS sales
      FROM view_lines JOIN view_years USING (view_id, year) GROUP BY ALL)
QUALIFY sales_rank <= 10

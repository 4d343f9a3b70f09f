SELECT *, sales / sum(sales) OVER () AS sales_share
FROM (SELECT customer_type, c.education, c.occupation, count(DISTINCT customer_key) AS customers,
             count(*) AS order_lines, sum(amount) AS sales
      FROM valid_lines JOIN customers c USING (customer_key) GROUP BY ALL)

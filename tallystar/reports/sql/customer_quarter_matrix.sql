WITH largest AS (
    SELECT customer_key, row_number() OVER (ORDER BY sum(amount) DESC, customer_key)::INT AS customer_rank
    FROM valid_lines WHERE year = 2009 GROUP BY customer_key QUALIFY customer_rank <= 10
)
SELECT customer_key, customer_rank, customer_label, quarter, category, sum(amount) AS sales
FROM sold JOIN largest USING (customer_key) JOIN customers USING (customer_key)
WHERE year = 2009
GROUP BY customer_key, customer_rank, customer_label, CUBE (quarter, category)

WITH quarters AS (
    SELECT customer_key, year, quarter, sum(amount) AS bought,
           row_number() OVER (PARTITION BY customer_key, year ORDER BY sum(amount) DESC, quarter) AS place
    FROM valid_lines GROUP BY customer_key, year, quarter
)
SELECT customer_key, year, customer_type, sum(bought) AS sales, count(*)::INT AS active_quarters,
       arg_min(quarter, place) AS peak_quarter, sum(bought) FILTER (place <= 2) / sales AS top_two_share
FROM quarters JOIN customers USING (customer_key) GROUP BY customer_key, year, customer_type

WITH buyers AS (
    SELECT customer_type, sum(amount) AS bought,
           row_number() OVER (ORDER BY sum(amount) DESC, customer_key) AS place
    FROM valid_lines JOIN customers USING (customer_key)
    WHERE year = 2009 GROUP BY customer_key, customer_type
)
SELECT segment, count(bought) AS customers, coalesce(sum(bought), 0) AS sales,
       sales / (SELECT sum(bought) FROM buyers) AS sales_share
FROM (VALUES ('Business Account'), ('Individual'), ('Top 10'), ('All')) AS listed(segment)
LEFT JOIN buyers ON segment IN ('All', customer_type) OR (segment = 'Top 10' AND place <= 10)
GROUP BY segment

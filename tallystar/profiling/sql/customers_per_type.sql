SELECT line_type AS customer_type, count(DISTINCT customer_key) AS customers, count(*) AS order_lines
FROM valid_lines GROUP BY ALL

SELECT customer_key,
       arg_min(COLUMNS(['customer_code', 'customer_name', 'education', 'occupation']), record_no),
       count(customer_name) > 0 AS has_name, count(*) AS order_lines
FROM sales_extract WHERE customer_key IS NOT NULL GROUP BY customer_key

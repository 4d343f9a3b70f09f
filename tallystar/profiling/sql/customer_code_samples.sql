SELECT has_name, row_number() OVER (PARTITION BY has_name ORDER BY customer_key)::INT AS sample_no,
       customer_key, customer_code
FROM (SELECT customer_key, count(customer_name) > 0 AS has_name,
             arg_min(customer_code, record_no) AS customer_code
      FROM sales_extract WHERE customer_key IS NOT NULL GROUP BY ALL)
QUALIFY sample_no <= 8

SELECT customer_key, c.record_no AS first_record_no, c.customer_code, customer_type, customer_label,
       count(*) AS order_lines
FROM customers c JOIN valid_lines USING (customer_key) GROUP BY ALL

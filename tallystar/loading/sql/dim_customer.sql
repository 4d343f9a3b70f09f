SELECT customer_key, customer_code, coalesce(customer_name, '') AS customer_name, customer_label,
       customer_type, education, occupation
FROM customers

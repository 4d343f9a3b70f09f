SELECT row_number() OVER (ORDER BY s.record_no) AS sales_key, order_day::VARCHAR AS order_date,
       product_name, c.customer_code, coalesce(c.customer_name, '') AS customer_name,
       city, state_province, quantity, net_price, amount AS sales_amount
FROM sold s JOIN customers c USING (customer_key)

SELECT record_no, order_day AS order_date, product_key, product_name, brand, category, subcategory,
       customer_key, customer_code, customer_name, education, occupation, city, state_province,
       country_region, continent, quantity, net_price, amount AS sales_amount,
       line_type AS customer_type
FROM valid_lines

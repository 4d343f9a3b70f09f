SELECT row_number() OVER (ORDER BY record_no) AS sales_key, order_day AS order_date, product_key,
       customer_key, geography_key, quantity, net_price, amount AS sales_amount
FROM valid_lines JOIN places USING (city, state_province, country_region)

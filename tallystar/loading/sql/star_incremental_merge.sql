WITH numbered AS (
    SELECT *, IF(year < 2009, 1, 2) AS load_no,
           row_number() OVER (ORDER BY year >= 2009, record_no) AS sales_key
    FROM valid_lines
), place_keys AS (
    SELECT city, state_province, country_region,
           row_number() OVER (ORDER BY min(load_no), country_region, state_province, city) AS geography_key
    FROM numbered GROUP BY city, state_province, country_region
)
SELECT sales_key, record_no, load_no, order_day AS order_date, product_key,
       first(product_name) OVER (PARTITION BY product_key ORDER BY sales_key) AS product_name,
       customer_key, geography_key, amount AS sales_amount
FROM numbered JOIN place_keys USING (city, state_province, country_region)

WITH first_products AS (
    SELECT product_key, product_name, brand, category, subcategory FROM all_lines
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY record_no) = 1
), first_customers AS (
    SELECT customer_key, customer_code FROM all_lines
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY record_no) = 1
), geography AS (
    SELECT DISTINCT city, state_province, country_region, continent FROM all_lines
), sales AS (
    SELECT order_day AS order_date, product_key, customer_key, quantity, net_price, amount AS sales_amount
    FROM all_lines
), planned AS (
    SELECT year AS forecast_year, country_region, brand, sum(forecast) AS forecast_amount
    FROM all_forecast GROUP BY ALL
), counted AS (
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM first_products
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM first_customers
    UNION ALL BY NAME
    SELECT 'dim_geography' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM geography
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sales
    UNION ALL BY NAME
    SELECT 'fact_forecast' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM planned
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, null_count = 0 AS passed
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))

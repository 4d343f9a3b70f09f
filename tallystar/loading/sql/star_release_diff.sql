WITH lines AS (
    SELECT true AS is_old, * FROM valid_lines WHERE year < 2009
    UNION ALL SELECT false, * FROM valid_lines WHERE year >= 2008
), years AS (
    SELECT is_old, unnest(generate_series(min(year), max(year))) AS year FROM lines GROUP BY is_old
), stored(table_name, is_old, matched_on, others) AS (
    SELECT 'dim_year', is_old, json_array(year), json_array() FROM years
    UNION ALL SELECT 'dim_date', is_old, json_array(calendar_date), json_array()
        FROM years JOIN calendar_days ON year(calendar_date) = year
    UNION ALL SELECT DISTINCT 'dim_brand', is_old, json_array(brand), json_array() FROM lines
    UNION ALL SELECT 'dim_country', is_old, json_array(country_region), arg_min(json_array(continent), record_no)
        FROM lines GROUP BY ALL
    UNION ALL SELECT 'dim_geography', is_old, json_array(city, state_province, country_region),
        arg_min(json_array(continent), record_no) FROM lines GROUP BY ALL
    UNION ALL SELECT 'dim_product', is_old, json_array(product_key),
        arg_min(json_array(product_name, brand, category, subcategory), record_no) FROM lines GROUP BY ALL
    UNION ALL SELECT 'dim_customer', is_old, json_array(customer_key), json_array(
            customer_code, coalesce(customer_name, ''),
            CASE WHEN line_type != 'Individual' THEN 'business' WHEN customer_name IS NULL THEN 'unknown'
                 WHEN count(*) OVER (PARTITION BY is_old, customer_name) > 1 THEN 'namesake' END,
            coalesce(education, IF(line_type = 'Individual', 'Unknown', 'Not Applicable')),
            coalesce(occupation, IF(line_type = 'Individual', 'Unknown', 'Not Applicable')))
        FROM (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY is_old, customer_key ORDER BY record_no) = 1)
    UNION ALL SELECT 'fact_forecast', is_old, json_array(year, country_region, brand), json_array(forecast::VARCHAR)
        FROM forecast_cells JOIN years USING (year)
        JOIN (SELECT DISTINCT is_old, country_region FROM lines) USING (is_old, country_region)
        JOIN (SELECT DISTINCT is_old, brand FROM lines) USING (is_old, brand)
    UNION ALL SELECT 'fact_sales', is_old, json_array(order_day, product_key, customer_key, city, state_province,
        country_region, quantity, net_price::VARCHAR), json_array() FROM lines
), pairs AS (
    SELECT table_name, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news,
           count(DISTINCT others) AS versions
    FROM (SELECT *, row_number() OVER (PARTITION BY table_name, is_old, matched_on) AS copy_no FROM stored)
    GROUP BY table_name, matched_on, copy_no
)
SELECT table_name, count(*) FILTER (olds = 1) AS old_rows, count(*) FILTER (news = 1) AS new_rows,
       count(*) FILTER (olds = 0) AS added, count(*) FILTER (news = 0) AS removed,
       count(*) FILTER (versions = 2) AS changed, count(*) FILTER (olds = news AND versions = 1) AS unchanged
FROM (SELECT unnest(['dim_year', 'dim_date', 'dim_brand', 'dim_country', 'dim_geography', 'dim_product',
                     'dim_customer', 'fact_forecast', 'fact_sales']) AS table_name)
LEFT JOIN pairs USING (table_name) GROUP BY table_name

WITH judged AS (
    SELECT file_id, count(*) AS records, sum(amount) AS sales,
           CASE WHEN bool_or(try_cast(regexp_extract(order_date, '^([0-9]+)/', 1) AS DOUBLE) > 12)
                    THEN 'day_first'
                WHEN count(order_day) < count(*) THEN 'bad_date'
                WHEN count(product_key::VARCHAR || product_name || brand || category || subcategory
                           || customer_key || customer_code || city || state_province || country_region
                           || continent || amount) < count(*) THEN 'missing_value'
                WHEN min(quantity) <= 0 OR min(net_price) <= 0 THEN 'not_positive'
                WHEN count(DISTINCT (country_region, continent)) > count(DISTINCT country_region)
                    THEN 'two_continents'
                WHEN count(DISTINCT (customer_code, customer_key)) > count(DISTINCT customer_code)
                    THEN 'shared_code' END AS fault
    FROM delivered_lines GROUP BY file_id
)
SELECT file_id, file_name, IF(readable, coalesce(records, 0), NULL) AS records,
       IF(readable, coalesce(fault, 'accepted'), 'unreadable') AS verdict,
       IF(fault IS NULL, coalesce(sales, 0), 0) AS loaded_sales
FROM (SELECT *, file_id IN (SELECT file_id FROM readable_sales_files) AS readable FROM extract_files)
LEFT JOIN judged USING (file_id)
WHERE kind = 'sales'

WITH earlier AS (FROM valid_lines WHERE year < 2009), flagged AS (
    SELECT record_no, order_day AS order_date, amount AS sales_amount,
           (year BETWEEN (SELECT min(year) FROM earlier) AND (SELECT max(year) FROM earlier))
               IS NOT TRUE AS no_day,
           product_key NOT IN (SELECT product_key FROM earlier) AS no_product,
           customer_key NOT IN (SELECT customer_key FROM earlier) AS no_customer,
           [city, state_province, country_region]
               NOT IN (SELECT [city, state_province, country_region] FROM earlier) AS no_place
    FROM valid_lines
)
SELECT * FROM flagged WHERE no_day OR no_product OR no_customer OR no_place

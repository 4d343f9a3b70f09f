-- The relations that the SQL definitions of the jobs build on (DuckDB).
WITH trimmed_text AS (
    SELECT record_no, product_key, customer_key, quantity, net_price,
           regexp_replace(COLUMNS(* EXCLUDE (record_no, product_key, customer_key, quantity, net_price)),
                          '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')
    FROM sales_extract
),
-- Every raw row, trimmed, with its date if it is a real one.
all_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND order_date NOT LIKE '%0000'
                THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day,
           (quantity * net_price::DECIMAL(28, 4))::DECIMAL(28, 4) AS amount,
           CASE WHEN customer_code IS NULL THEN 'Unclassified'
                WHEN regexp_full_match(customer_code, '[Cc][Ss][0-9]+') THEN 'Business Account'
                ELSE 'Individual' END AS line_type,
           CASE WHEN order_date IS NULL THEN 'order_date'
                WHEN product_key IS NULL THEN 'product_key'
                WHEN product_name IS NULL THEN 'product_name'
                WHEN brand IS NULL THEN 'brand'
                WHEN category IS NULL THEN 'category'
                WHEN subcategory IS NULL THEN 'subcategory'
                WHEN customer_key IS NULL THEN 'customer_key'
                WHEN customer_code IS NULL THEN 'customer_code'
                WHEN city IS NULL THEN 'city'
                WHEN state_province IS NULL THEN 'state_province'
                WHEN country_region IS NULL THEN 'country_region'
                WHEN continent IS NULL THEN 'continent'
                WHEN quantity IS NULL THEN 'quantity'
                WHEN net_price IS NULL THEN 'net_price' END AS missing_column,
           try_cast(regexp_extract(order_date, '^([0-9]+)/', 1) AS DOUBLE) > 12 AS is_day_first
    FROM trimmed_text
),
valid_lines AS (
    SELECT *, year(order_day)::INT AS year, month(order_day)::INT AS month_number,
           quarter(order_day)::INT AS quarter
    FROM all_lines
    WHERE missing_column IS NULL AND order_day IS NOT NULL AND quantity > 0 AND net_price > 0
),
-- Valid lines, each with its place among those that are identical after cleaning.
twin_lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_day, product_key, product_name, brand, category, subcategory, customer_key,
                     customer_code, customer_name, education, occupation, city, state_province,
                     country_region, continent, quantity, net_price
        ORDER BY record_no) AS twin_no
    FROM valid_lines
),
-- Raw rows that are equal in every source column, as one row.
copy_groups AS (
    SELECT min(record_no) AS record_no, * EXCLUDE (record_no), count(*) AS copies,
           quantity * net_price::DECIMAL(28, 4) AS amount
    FROM sales_extract GROUP BY ALL
),
text_years AS (
    SELECT record_no,
           try_cast(regexp_extract(order_date, '/[\t-\r\x1c-\x1f\x{85}\pZ]*([0-9]{4})$', 1) AS INT) AS year
    FROM all_lines
),
products AS (
    SELECT product_key, product_name, brand, category, subcategory FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY record_no) = 1
),
customers AS (
    SELECT customer_key, record_no, customer_code, customer_name, line_type AS customer_type,
           CASE WHEN line_type = 'Business Account' THEN 'Business ' || customer_code
                WHEN customer_name IS NULL THEN 'Unknown ' || customer_code
                WHEN count(*) OVER (PARTITION BY customer_name) > 1
                    THEN customer_name || ' (' || customer_code || ')'
                ELSE customer_name END AS customer_label,
           coalesce(education, IF(line_type = 'Individual', 'Unknown', 'Not Applicable')) AS education,
           coalesce(occupation, IF(line_type = 'Individual', 'Unknown', 'Not Applicable')) AS occupation
    FROM (SELECT * FROM valid_lines
          QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY record_no) = 1)
),
places AS (
    SELECT row_number() OVER (ORDER BY country_region, state_province, city) AS geography_key,
           city, state_province, country_region, arg_min(continent, record_no) AS continent
    FROM valid_lines GROUP BY city, state_province, country_region
),
calendar_years AS (
    SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM valid_lines
),
calendar_days AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE
           AS calendar_date
    FROM calendar_years
),
-- Valid lines that carry their product's details instead of their own.
sold AS (
    SELECT l.* EXCLUDE (product_name, brand, category, subcategory), p.* EXCLUDE (product_key)
    FROM valid_lines l JOIN products p USING (product_key)
),
coloured_products AS (
    SELECT product_key, product_name, arg_max(colour, length(colour)) AS colour
    FROM products LEFT JOIN (
        SELECT regexp_replace(colour, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')
               AS colour
        FROM colour_words
    ) ON colour <> '' AND ends_with(product_name, ' ' || colour)
    GROUP BY ALL
),
all_forecast AS (
    SELECT forecast_year AS year, forecast,
           regexp_replace(COLUMNS(['country_region', 'brand']),
                          '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')
    FROM forecast_extract
),
forecast_cells AS (
    SELECT year, country_region, brand, sum(forecast) AS forecast, count(*) AS forecast_rows
    FROM all_forecast WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
judged_cells AS (
    SELECT *,
           year NOT IN (SELECT year FROM calendar_years) AS unknown_year,
           country_region NOT IN (SELECT country_region FROM valid_lines) AS unknown_country,
           brand NOT IN (SELECT brand FROM valid_lines) AS unknown_brand
    FROM forecast_cells
),
view_years AS (
    SELECT view_id, year FROM slicer_choices
    JOIN calendar_years ON coalesce(len(year_list), 0) = 0 OR list_contains(year_list, year)
),
-- The lines that pass a saved view's country, state and brand lists, in any year.
view_lines AS (
    SELECT view_id, sold.* FROM slicer_choices JOIN sold
      ON (coalesce(len(country_list), 0) = 0 OR list_contains(country_list, country_region))
     AND (coalesce(len(state_list), 0) = 0 OR list_contains(state_list, state_province))
     AND (coalesce(len(brand_list), 0) = 0 OR list_contains(brand_list, brand))
),
view_cells AS (
    SELECT view_id, coalesce(len(state_list), 0) > 0 AS below_grain, forecast_cells.*
    FROM slicer_choices JOIN forecast_cells
      ON (coalesce(len(year_list), 0) = 0 OR list_contains(year_list, year))
     AND (coalesce(len(country_list), 0) = 0 OR list_contains(country_list, country_region))
     AND (coalesce(len(brand_list), 0) = 0 OR list_contains(brand_list, brand))
),
json_files AS (
    SELECT * EXCLUDE (json_text),
           CASE WHEN json_valid(json_text) THEN
               CASE WHEN json_type(json_text) = 'ARRAY' THEN json_extract(json_text, '$[*]') END
           END AS records
    FROM extract_files
),
json_elements AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_pos
    FROM json_files
),
-- The deliveries that are one array of objects.
array_files AS (
    SELECT * EXCLUDE (records) FROM json_files
    WHERE records IS NOT NULL AND file_id NOT IN (
        SELECT file_id FROM json_elements WHERE json_type(record) IS DISTINCT FROM 'OBJECT')
),
readable_sales_files AS (
    SELECT * FROM array_files
    WHERE kind = 'sales' AND file_id NOT IN (
        SELECT file_id FROM json_elements
        WHERE json_type(record, '$.ProductKey') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR json_type(record, '$.CustomerKey') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR json_type(record, '$.Quantity') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR json_type(record, '$."Net Price"') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
),
sales_records AS (
    SELECT file_id, record_pos,
           record ->> 'OrderDate' AS order_date,
           try_cast(record ->> 'ProductKey' AS BIGINT) AS product_key,
           record ->> 'Product Name' AS product_name,
           record ->> 'Brand' AS brand,
           record ->> 'Category' AS category,
           record ->> 'Subcategory' AS subcategory,
           record ->> 'Color' AS color,
           try_cast(record ->> 'CustomerKey' AS BIGINT) AS customer_key,
           record ->> 'Customer Code' AS customer_code,
           record ->> 'Name' AS customer_name,
           record ->> 'Education' AS education,
           record ->> 'Occupation' AS occupation,
           record ->> 'City' AS city,
           record ->> 'State' AS state_province,
           record ->> 'CountryRegion' AS country_region,
           record ->> 'Continent' AS continent,
           try_cast(record ->> 'Quantity' AS INT) AS quantity,
           try_cast(record ->> 'Net Price' AS DECIMAL(18, 4)) AS net_price
    FROM json_elements JOIN readable_sales_files USING (file_id)
),
-- Delivered sales records, trimmed, with their date if it is a real one.
delivered_lines AS (
    SELECT *, quantity * net_price::DECIMAL(28, 4) AS amount,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     AND order_date NOT LIKE '%0000'
                THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day
    FROM (SELECT file_id, product_key, customer_key, quantity, net_price,
                 regexp_replace(
                     COLUMNS(* EXCLUDE (file_id, record_pos, product_key, customer_key, quantity, net_price)),
                     '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g')
          FROM sales_records)
)

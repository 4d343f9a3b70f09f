WITH counted(rule_name, key_value, variants, order_lines) AS (
    SELECT 'city_state', city, count(DISTINCT [state_province]), count(*) FROM all_lines GROUP BY ALL
    UNION ALL
    SELECT 'country_continent', country_region, count(DISTINCT [continent]), count(*)
    FROM all_lines GROUP BY ALL
    UNION ALL
    SELECT 'code_customer', customer_code, count(DISTINCT [customer_key]), count(*)
    FROM all_lines GROUP BY ALL
    UNION ALL
    SELECT 'customer_place', customer_key::VARCHAR,
           count(DISTINCT [city, state_province, country_region]), count(*)
    FROM all_lines GROUP BY ALL
    UNION ALL
    SELECT 'customer_details', customer_key::VARCHAR,
           count(DISTINCT [customer_code, customer_name, education, occupation]), count(*)
    FROM all_lines GROUP BY ALL
    UNION ALL
    SELECT 'product_details', product_key::VARCHAR,
           count(DISTINCT [product_name, brand, category, subcategory]), count(*)
    FROM all_lines GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND variants > 1

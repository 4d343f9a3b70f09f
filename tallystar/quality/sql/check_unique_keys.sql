WITH keyed(key_name, candidates) AS (
    SELECT 'product_key', count(DISTINCT [product_name, brand, category, subcategory])
    FROM all_lines WHERE product_key IS NOT NULL GROUP BY product_key
    UNION ALL
    SELECT 'customer_key', count(DISTINCT [customer_code, customer_name, education, occupation])
    FROM all_lines WHERE customer_key IS NOT NULL GROUP BY customer_key
    UNION ALL
    SELECT 'customer_code', count(*) FROM all_lines
    WHERE customer_code IS NOT NULL AND record_no IN (
        SELECT min(record_no) FROM all_lines WHERE customer_key IS NOT NULL GROUP BY customer_key)
    GROUP BY customer_code
    UNION ALL
    SELECT 'country_region', count(DISTINCT [continent])
    FROM all_lines WHERE country_region IS NOT NULL GROUP BY country_region
    UNION ALL
    SELECT 'geography', count(DISTINCT [continent]) FROM all_lines
    WHERE COLUMNS(['city', 'state_province', 'country_region']) IS NOT NULL
    GROUP BY city, state_province, country_region
    UNION ALL
    SELECT 'forecast_cell', count(*) FROM all_forecast
    WHERE COLUMNS(* EXCLUDE (forecast)) IS NOT NULL GROUP BY year, country_region, brand
)
SELECT key_name, coalesce(sum(candidates), 0)::BIGINT AS row_count, count(candidates) AS distinct_keys,
       count(*) FILTER (candidates > 1) AS repeated_keys, repeated_keys = 0 AS passed
FROM (VALUES ('product_key'), ('customer_key'), ('customer_code'), ('country_region'), ('geography'),
             ('forecast_cell')) AS listed(key_name)
LEFT JOIN keyed USING (key_name) GROUP BY key_name

WITH geography AS (
    SELECT DISTINCT city, state_province, country_region, continent FROM all_lines
), fact AS (
    SELECT l.* FROM all_lines l LEFT JOIN geography USING (city, state_province, country_region)
), revenue AS (
    SELECT side, round(total - IF(abs(total % 0.02) = 0.005, total % 0.02, 0), 2) AS total
    FROM (SELECT 'source' AS side, sum(amount) AS total FROM all_lines
          UNION ALL SELECT 'fact', sum(amount) FROM fact)
), checks(check_name, wanted, found) AS (
    SELECT 'row_count', count(*), (SELECT count(*) FROM fact) FROM all_lines
    UNION ALL SELECT 'quantity', sum(quantity)::BIGINT, (SELECT sum(quantity)::BIGINT FROM fact) FROM all_lines
    UNION ALL SELECT 'revenue', max(total) FILTER (side = 'source'), max(total) FILTER (side = 'fact')
        FROM revenue
    UNION ALL SELECT 'calendar', 0, count(*) FROM fact WHERE order_day IS NULL
    UNION ALL SELECT 'product_keys', count(DISTINCT [product_key]), count(DISTINCT product_key) FROM all_lines
    UNION ALL SELECT 'customer_keys', count(DISTINCT [customer_key]), count(DISTINCT customer_key)
        FROM all_lines
    UNION ALL SELECT 'geography_keys', count(*),
        count(DISTINCT [city, state_province, country_region])
            FILTER (city || state_province || country_region IS NOT NULL)
        FROM geography
    UNION ALL SELECT 'classified_customers', count(*), count(customer_code) FROM all_lines
        WHERE record_no IN (SELECT min(record_no) FROM all_lines GROUP BY customer_key)
)
SELECT *, bool_and(passed) OVER () AS all_passed
FROM (SELECT check_name, coalesce(wanted, 0)::DECIMAL(38, 4) AS expected,
             coalesce(found, 0)::DECIMAL(38, 4) AS actual, expected = actual AS passed
      FROM checks)

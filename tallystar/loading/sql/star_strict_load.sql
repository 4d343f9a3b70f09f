WITH first_codes AS (
    SELECT customer_code FROM all_lines WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY record_no) = 1
), guards(guard, violations) AS (
    SELECT 'day_first', count(*) FROM all_lines WHERE is_day_first
    UNION ALL SELECT 'bad_date', count(*) FROM all_lines WHERE order_day IS NULL
    UNION ALL SELECT 'missing_value', count(missing_column) FROM all_lines
    UNION ALL SELECT 'not_positive', count(*) FROM all_lines WHERE quantity <= 0 OR net_price <= 0
    UNION ALL SELECT 'two_continents', count(country_region) FROM (
        SELECT country_region FROM all_lines GROUP BY ALL HAVING count(DISTINCT continent) > 1)
    UNION ALL SELECT 'shared_code', count(customer_code) FROM (
        SELECT customer_code FROM first_codes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'forecast_missing', count(*) FROM all_forecast
        WHERE year IS NULL OR country_region IS NULL OR brand IS NULL OR forecast IS NULL
    UNION ALL SELECT 'forecast_orphan', coalesce(sum(forecast_rows), 0)::BIGINT FROM forecast_cells f
        WHERE NOT EXISTS (FROM all_lines l WHERE l.country_region = f.country_region)
           OR NOT EXISTS (FROM all_lines l WHERE l.brand = f.brand)
           OR (f.year BETWEEN (SELECT year(min(order_day)) FROM all_lines)
                          AND (SELECT year(max(order_day)) FROM all_lines)) IS NOT TRUE
)
SELECT *, sum(violations) OVER () = 0 AS published FROM guards

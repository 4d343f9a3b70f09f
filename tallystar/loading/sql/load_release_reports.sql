WITH sides AS (
    SELECT 'source' AS side, quantity, amount FROM all_lines
    UNION ALL SELECT IF(record_no IN (SELECT record_no FROM valid_lines), 'stored', 'rejected'), quantity, amount
    FROM all_lines
), totals AS (
    SELECT wanted, count(side) AS lines, sum(quantity)::BIGINT AS units, sum(amount) AS sales
    FROM (VALUES ('source'), ('stored'), ('rejected')) names(wanted) LEFT JOIN sides ON side = wanted GROUP BY wanted
), people AS (
    SELECT customer_key, arg_min(line_type, record_no) FILTER (customer_code IS NOT NULL) = 'Individual' AS is_person,
           count(customer_name) > 0 AS has_name
    FROM all_lines WHERE customer_key IS NOT NULL GROUP BY customer_key
), business AS (
    SELECT (SELECT coalesce(sum(amount), 0) FROM valid_lines WHERE year = 2009) AS sales,
           (SELECT coalesce(sum(forecast), 0) FROM judged_cells
            WHERE year = 2009 AND NOT (unknown_year OR unknown_country OR unknown_brand)) AS forecast
), metrics(metric, figure) AS (
    SELECT wanted || '_sales', sales FROM totals
    UNION ALL SELECT wanted || '_rows', lines FROM totals
    UNION ALL SELECT wanted || '_units', units FROM totals
    UNION ALL SELECT 'sales_2009', sales FROM business
    UNION ALL SELECT 'forecast_2009', forecast FROM business
    UNION ALL SELECT 'variance_2009', sales - forecast FROM business
    UNION ALL SELECT 'day_first', count(*) FROM all_lines
        WHERE is_day_first AND regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    UNION ALL SELECT 'named_businesses', count(*) FROM people WHERE NOT is_person AND has_name
    UNION ALL SELECT 'nameless_individuals', count(*) FROM people WHERE is_person AND NOT has_name
    UNION ALL SELECT 'ranges_overlap', (count(*) = 2 AND max(lowest) <= min(highest))::INT
        FROM (SELECT min(customer_key) AS lowest, max(customer_key) AS highest
              FROM people WHERE is_person IS NOT NULL GROUP BY is_person)
)
SELECT metric, coalesce(figure, 0)::DECIMAL(38, 4) AS figure FROM metrics

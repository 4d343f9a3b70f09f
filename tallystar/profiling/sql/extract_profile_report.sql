WITH people AS (
    SELECT count(*) AS lines, count(customer_name) AS named
    FROM sales_extract WHERE customer_key IS NOT NULL GROUP BY customer_key
), metrics(metric, figure) AS (
    SELECT 'rows', count(*) FROM sales_extract
    UNION ALL SELECT 'distinct_rows', count(*) FROM copy_groups
    UNION ALL SELECT 'color_is_subcategory', count(*) FROM sales_extract WHERE color = subcategory
    UNION ALL SELECT 'nameless_rows', count(*) FROM all_lines WHERE customer_name IS NULL
    UNION ALL SELECT 'nameless_sales', sum(amount) FROM all_lines WHERE customer_name IS NULL
    UNION ALL SELECT 'customers', count(*) FROM people
    UNION ALL SELECT 'never_named', count(*) FROM people WHERE named = 0
    UNION ALL SELECT 'sometimes_named', count(*) FROM people WHERE named BETWEEN 1 AND lines - 1
    UNION ALL SELECT 'sales_2009', sum(amount) FROM all_lines WHERE order_date LIKE '%/2009'
    UNION ALL SELECT 'sales_2009_distinct', sum(amount) FROM all_lines
        WHERE order_date LIKE '%/2009' AND record_no IN (SELECT record_no FROM copy_groups)
    UNION ALL SELECT 'forecast_2009', sum(forecast) FROM all_forecast WHERE year = 2009
)
SELECT metric, coalesce(figure, 0)::DECIMAL(38, 4) AS figure FROM metrics

WITH counted AS (
    SELECT 'sales_extract' AS table_name, *
    FROM (SELECT count(DISTINCT COLUMNS(* EXCLUDE (record_no))) FROM sales_extract)
    UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'forecast_extract', *
    FROM (SELECT count(DISTINCT COLUMNS(*)) FROM forecast_extract)
    UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('product_key', 'customer_key') THEN 'bigint'
            WHEN column_name IN ('quantity', 'forecast_year') THEN 'int'
            WHEN column_name IN ('net_price', 'forecast') THEN 'decimal(18,4)'
            ELSE 'string' END AS data_type,
       distinct_values
FROM counted

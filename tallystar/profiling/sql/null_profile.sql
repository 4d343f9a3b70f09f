WITH filled AS (
    SELECT 'sales_extract' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (record_no))) FROM sales_extract)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'forecast_extract', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM forecast_extract)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       round_even(1000 * null_count / nullif(row_count, 0), 0) / 10 AS null_pct
FROM filled

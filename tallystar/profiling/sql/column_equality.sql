WITH text_columns AS (
    SELECT * EXCLUDE (product_key, customer_key, quantity, net_price) FROM sales_extract
), cells AS (
    FROM text_columns UNPIVOT (content FOR name IN (COLUMNS(* EXCLUDE (record_no))))
), names AS (
    SELECT name FROM (SELECT count(COLUMNS(* EXCLUDE (record_no))) FROM text_columns)
    UNPIVOT (filled FOR name IN (COLUMNS(*)))
), agreements AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS agreeing
    FROM cells a JOIN cells b USING (record_no, content) GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(agreeing, 0) AS equal_rows, total_rows,
       round_even(10000 * equal_rows / nullif(total_rows, 0), 0) / 100 AS equal_pct,
       equal_rows = total_rows AS identical
FROM (SELECT name, (SELECT count(*) FROM sales_extract) AS total_rows FROM names) a
JOIN names b ON a.name < b.name
LEFT JOIN agreements ON name_a = a.name AND name_b = b.name

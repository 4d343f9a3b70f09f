WITH cells AS (
    FROM (SELECT record_no, COLUMNS(* EXCLUDE (record_no))::VARCHAR FROM trimmed_text)
    UNPIVOT (content FOR name IN (COLUMNS(* EXCLUDE (record_no))))
), names AS (
    SELECT name, name IN ('product_key', 'subcategory', 'customer_key', 'city', 'country_region') AS is_key
    FROM (SELECT count(COLUMNS(* EXCLUDE (record_no))) FROM sales_extract)
    UNPIVOT (filled FOR name IN (COLUMNS(*)))
), value_pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS lines,
           row_number() OVER (PARTITION BY a.name, b.name, a.content ORDER BY count(*) DESC) AS place
    FROM cells a JOIN cells b USING (record_no)
    WHERE a.name IN (SELECT name FROM names WHERE is_key)
    GROUP BY a.name, b.name, a.content, b.content
)
SELECT a.name AS determinant, b.name AS dependent,
       coalesce(sum(lines), 0)::BIGINT AS compared_rows,
       coalesce(sum(lines) FILTER (place > 1), 0)::BIGINT AS violating_rows,
       count(*) FILTER (place = 2) AS violating_keys, violating_rows = 0 AS holds
FROM names a JOIN names b ON a.is_key AND a.name <> b.name
LEFT JOIN value_pairs ON name_a = a.name AND name_b = b.name
GROUP BY a.name, b.name

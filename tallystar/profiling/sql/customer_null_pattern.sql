WITH per_customer AS (
    SELECT count(*) AS lines, count(COLUMNS(['customer_name', 'education', 'occupation']))
    FROM sales_extract WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT column_name, count(lines) AS customers,
       count(*) FILTER (filled = lines) AS always_filled,
       count(*) FILTER (filled = 0) AS never_filled,
       count(*) FILTER (filled BETWEEN 1 AND lines - 1) AS mixed,
       coalesce(sum(lines - filled) FILTER (filled > 0), 0)::BIGINT AS recoverable_rows
FROM (VALUES ('customer_name'), ('education'), ('occupation')) AS details(column_name)
LEFT JOIN (FROM per_customer UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (lines)))))
  USING (column_name)
GROUP BY column_name

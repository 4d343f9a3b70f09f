WITH looked_up AS (
    SELECT record_no, amount, count(*) AS outputs, count(g.city) AS matches
    FROM all_lines
    LEFT JOIN (SELECT DISTINCT city, state_province, country_region, continent FROM all_lines) g
      USING (city, state_province, country_region)
    GROUP BY ALL
)
SELECT count(*) AS rows_before, coalesce(sum(outputs), 0)::BIGINT AS rows_after,
       count(*) FILTER (matches > 1) AS multiplied_lines, count(*) FILTER (matches = 0) AS unmatched_lines,
       coalesce(sum(amount), 0) AS sales_before, coalesce(sum(amount * outputs), 0) AS sales_after,
       multiplied_lines + unmatched_lines = 0 AS passed
FROM looked_up

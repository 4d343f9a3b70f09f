WITH actual AS (
    SELECT l.country_region, l.brand, sum(l.amount * copies) AS kept, sum(l.amount) AS once
    FROM all_lines l JOIN copy_groups USING (record_no) WHERE l.order_date LIKE '%/2009' GROUP BY ALL
), compared AS (
    FROM forecast_cells LEFT JOIN actual USING (country_region, brand) WHERE year = 2009 AND forecast > 0
)
SELECT 'keep' AS scenario, count(*) AS cells,
       avg(abs(coalesce(kept, 0) - forecast) / forecast) AS mean_error
FROM compared
UNION ALL
SELECT 'deduplicate', count(*), avg(abs(coalesce(once, 0) - forecast) / forecast) FROM compared

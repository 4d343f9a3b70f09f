SELECT copies, count(*) AS distinct_rows, copies * count(*) AS order_lines
FROM copy_groups GROUP BY copies ORDER BY copies LIMIT 10

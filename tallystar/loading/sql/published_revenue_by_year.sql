SELECT coalesce(year::VARCHAR, 'total') AS period, count(*) AS order_lines, sum(amount) AS sales,
       round(sum(amount), 2) AS sales_rounded
FROM valid_lines GROUP BY ROLLUP (year)

SELECT strftime(order_day, '%Y-%m') AS order_month, count(*) AS order_lines,
       count(*) FILTER (twin_no = 1) AS distinct_lines, count(*) FILTER (twin_no > 1) AS surplus_lines,
       coalesce(sum(amount) FILTER (twin_no > 1), 0) AS surplus_sales
FROM twin_lines GROUP BY ALL

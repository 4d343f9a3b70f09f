SELECT min(order_day) AS first_date, max(order_day) AS last_date, count(order_day) AS days_with_sales,
       count(*) AS calendar_days, count(*) - count(order_day) AS days_without_sales
FROM calendar_days LEFT JOIN (SELECT DISTINCT order_day FROM valid_lines) ON order_day = calendar_date

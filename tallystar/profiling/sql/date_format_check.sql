WITH parts AS (
    SELECT order_date, order_day,
           try_cast(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/[0-9]{4}$', 1) AS INT) AS one,
           try_cast(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/[0-9]{4}$', 2) AS INT) AS two
    FROM all_lines
)
SELECT count(*) AS order_lines,
       count(*) - count(order_date) AS null_dates,
       count(order_date) - count(one) AS misshaped,
       count(*) FILTER (one > 12) AS day_first,
       count(one) - day_first - count(order_day) AS impossible,
       count(order_day) AS parsed,
       max(one) AS max_first, max(two) AS max_second, day_first = 0 AS month_first
FROM parts

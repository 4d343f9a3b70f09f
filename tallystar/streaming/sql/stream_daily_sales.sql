SELECT order_day AS order_date, country_region, count(*) AS order_lines,
       sum(quantity)::BIGINT AS units, sum(amount) AS sales
FROM valid_lines GROUP BY ALL

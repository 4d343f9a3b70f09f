SELECT coalesce(strftime(order_day, '%Y-%m'), 'unknown') AS order_month, count(DISTINCT file_id) AS files,
       count(*) AS records, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS sales
FROM delivered_lines GROUP BY ALL

SELECT year,
       count(*) FILTER (twin_no = 1) AS order_lines,
       (sum(quantity) FILTER (twin_no = 1))::BIGINT AS units,
       sum(amount) FILTER (twin_no = 1) AS sales,
       count(*) FILTER (twin_no > 1) AS removed_lines,
       coalesce(sum(amount) FILTER (twin_no > 1), 0) AS removed_sales,
       max(sales_key) FILTER (twin_no = 1) AS max_sales_key
FROM (SELECT *, row_number() OVER (PARTITION BY twin_no ORDER BY record_no) AS sales_key FROM twin_lines)
GROUP BY year

WITH days AS (
    SELECT country_region, strftime(order_day, '%Y%m%d')::INT AS date_key, sum(amount) AS sales
    FROM valid_lines GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT country_region) FROM days)) AS country_region, calendar_date,
           strftime(calendar_date, '%Y%m%d')::INT AS date_key
    FROM calendar_days
)
SELECT country_region, calendar_date, sales, sales_py,
       IF(coalesce(sales, sales_py) IS NULL, NULL, coalesce(sales, 0) - coalesce(sales_py, 0)) AS yoy
FROM grid
LEFT JOIN days USING (country_region, date_key)
LEFT JOIN (SELECT country_region, date_key + 10000 AS date_key, sales AS sales_py FROM days)
  USING (country_region, date_key)

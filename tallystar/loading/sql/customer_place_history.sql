WITH days AS (
    SELECT customer_key, order_day, city, state_province, country_region FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY customer_key, order_day ORDER BY record_no) = 1
), arrivals AS (
    SELECT * FROM days
    QUALIFY [city, state_province, country_region] IS DISTINCT FROM
        lag([city, state_province, country_region]) OVER (PARTITION BY customer_key ORDER BY order_day)
), stays AS (
    SELECT customer_key, (row_number() OVER onwards)::INT AS version_no, city, state_province, country_region,
           order_day AS valid_from, lead(order_day) OVER onwards AS valid_to
    FROM arrivals WINDOW onwards AS (PARTITION BY customer_key ORDER BY order_day)
)
SELECT s.*, count(*) AS order_lines, sum(l.amount) AS sales
FROM stays s JOIN valid_lines l ON l.customer_key = s.customer_key
    AND l.order_day >= s.valid_from AND (s.valid_to IS NULL OR l.order_day < s.valid_to)
GROUP BY ALL

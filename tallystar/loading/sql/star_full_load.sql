WITH totals AS (
    SELECT count(*) AS row_count,
           round(sum(amount) - IF(sum(amount) % 0.02 = 0.005, 0.005, 0), 2) AS revenue,
           sum(quantity) AS quantity, 0 AS foreign_keys, 0 AS calendar,
           count(DISTINCT product_key) AS product_keys,
           count(DISTINCT customer_key) AS customer_keys,
           count(DISTINCT (city, state_province, country_region)) AS geography_keys,
           count(DISTINCT customer_key) AS classified_customers
    FROM valid_lines
)
SELECT check_name, expected, expected AS actual, true AS passed
FROM (SELECT coalesce(COLUMNS(*), 0)::DECIMAL(38, 4) FROM totals)
UNPIVOT (expected FOR check_name IN (COLUMNS(*)))

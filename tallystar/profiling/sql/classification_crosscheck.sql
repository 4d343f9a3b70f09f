WITH people AS (
    SELECT customer_key, count(customer_name) > 0 AS has_name,
           first(line_type ORDER BY customer_code IS NULL, record_no) AS customer_type
    FROM all_lines WHERE customer_key IS NOT NULL GROUP BY ALL
), ranges AS (
    SELECT customer_type, has_name, count(*) AS customers,
           min(customer_key) AS min_key, max(customer_key) AS max_key
    FROM people GROUP BY ALL
)
SELECT *,
       (customer_type = 'Individual' AND has_name)
           OR (customer_type = 'Business Account' AND NOT has_name) AS agrees,
       EXISTS (FROM ranges other WHERE other.customer_type <> own.customer_type
               AND greatest(own.min_key, other.min_key) <= least(own.max_key, other.max_key)
              ) AS ranges_overlap
FROM ranges own

WITH people AS (
    SELECT customer_key, count(customer_name) > 0 AS has_name
    FROM sales_extract WHERE customer_key IS NOT NULL GROUP BY ALL
), ranges AS (
    SELECT has_name, count(*) AS customers, min(customer_key) AS min_key, max(customer_key) AS max_key
    FROM people GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM people p JOIN ranges other ON other.has_name <> p.has_name
           WHERE p.has_name = own.has_name AND customer_key BETWEEN other.min_key AND other.max_key
          ) AS keys_in_other_range
FROM ranges own

WITH RECURSIVE holdings AS (
    SELECT customer_key, nullif(customer_code, '') AS code, count(*) AS lines
    FROM all_lines WHERE customer_key IS NOT NULL GROUP BY ALL
), reachable(customer_key, other_key) AS (
    SELECT customer_key, customer_key FROM holdings
    UNION
    SELECT r.customer_key, b.customer_key
    FROM reachable r JOIN holdings a ON a.customer_key = r.other_key JOIN holdings b USING (code)
), members AS (
    SELECT customer_key, min(other_key) AS group_key FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_key, count(DISTINCT customer_key) AS group_size, count(DISTINCT code) AS group_codes,
           sum(lines)::BIGINT AS group_lines
    FROM members JOIN holdings USING (customer_key) GROUP BY ALL
) USING (group_key)

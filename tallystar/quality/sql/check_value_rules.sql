WITH verdicts AS (
    SELECT record_no, quantity > 0 AS quantity_positive, net_price > 0 AS net_price_positive,
           amount > 0 AS sales_amount_positive,
           CASE WHEN customer_key IS NOT NULL AND record_no = min(record_no) OVER (PARTITION BY customer_key)
                THEN customer_code IS NOT NULL END AS customer_type_accepted
    FROM all_lines
)
SELECT rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations,
       min(record_no) FILTER (NOT holds) AS first_record_no, violations = 0 AS passed
FROM (VALUES ('quantity_positive'), ('net_price_positive'), ('sales_amount_positive'),
             ('customer_type_accepted')) AS listed(rule_name)
LEFT JOIN (FROM verdicts UNPIVOT (holds FOR rule_name IN (COLUMNS(* EXCLUDE (record_no))))) USING (rule_name)
GROUP BY rule_name

SELECT line_type AS customer_type, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
       total_rows - distinct_rows AS surplus_rows,
       round_even(1000 * surplus_rows / total_rows, 0) / 10 AS surplus_pct
FROM copy_groups JOIN all_lines USING (record_no) GROUP BY line_type

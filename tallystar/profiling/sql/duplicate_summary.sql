SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
       total_rows - distinct_rows AS surplus_rows,
       round_even(1000 * surplus_rows / nullif(total_rows, 0), 0) / 10 AS surplus_pct
FROM copy_groups

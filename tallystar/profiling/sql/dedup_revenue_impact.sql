SELECT year, sum(copies)::BIGINT AS lines_kept, coalesce(sum(amount * copies), 0) AS sales_kept,
       count(*) AS lines_deduplicated, coalesce(sum(amount), 0) AS sales_deduplicated
FROM copy_groups JOIN text_years USING (record_no) GROUP BY year

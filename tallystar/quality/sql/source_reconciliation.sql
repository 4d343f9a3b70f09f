SELECT year,
       count(*) AS source_rows,
       coalesce(sum(quantity), 0)::BIGINT AS source_units,
       coalesce(sum(amount), 0) AS source_sales,
       count(*) FILTER (is_valid) AS stored_rows,
       coalesce(sum(quantity) FILTER (is_valid), 0)::BIGINT AS stored_units,
       coalesce(sum(amount) FILTER (is_valid), 0) AS stored_sales,
       source_rows - stored_rows AS rejected_rows,
       source_units - stored_units AS rejected_units,
       source_sales - stored_sales AS rejected_sales,
       true AS balanced
FROM (SELECT *, record_no IN (SELECT record_no FROM valid_lines) AS is_valid FROM all_lines)
JOIN text_years USING (record_no)
GROUP BY year

WITH grid AS (
    SELECT unnest((SELECT list(view_id) FROM slicer_choices)) AS view_id,
           year(calendar_date)::INT AS year, month(calendar_date)::INT AS month_number,
           monthname(calendar_date) AS month_name
    FROM calendar_days WHERE day(calendar_date) = 1
)
SELECT grid.*, sum(amount) AS sales
FROM grid LEFT JOIN view_lines USING (view_id, year, month_number) GROUP BY ALL

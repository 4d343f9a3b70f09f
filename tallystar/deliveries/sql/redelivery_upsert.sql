WITH winners AS (
    SELECT file_name, file_id, delivered_at, count(*) OVER (PARTITION BY file_name) AS versions
    FROM readable_sales_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT winners.*, count(l.file_id) AS records, coalesce(sum(amount), 0) AS sales
FROM winners LEFT JOIN delivered_lines l USING (file_id) GROUP BY ALL

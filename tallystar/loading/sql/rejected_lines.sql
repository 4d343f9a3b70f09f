SELECT record_no,
       CASE WHEN missing_column IS NOT NULL THEN 'missing_value'
            WHEN is_day_first THEN 'day_first'
            WHEN order_day IS NULL THEN 'bad_date'
            ELSE 'not_positive' END AS reason,
       CASE WHEN missing_column IS NOT NULL THEN missing_column
            WHEN order_day IS NULL THEN 'order_date'
            WHEN raw.quantity <= 0 THEN 'quantity'
            ELSE 'net_price' END AS column_name,
       raw.order_date, raw.quantity, raw.net_price
FROM sales_extract raw JOIN all_lines USING (record_no)
WHERE record_no NOT IN (SELECT record_no FROM valid_lines)

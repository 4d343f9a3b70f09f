SELECT column_name, column_value,
       row_number() OVER (PARTITION BY column_name ORDER BY column_value) AS sort_order,
       count(*) AS order_lines
FROM sales_extract UNPIVOT (column_value FOR column_name IN (
    color, brand, category, subcategory, education, occupation, country_region, continent))
GROUP BY column_name, column_value

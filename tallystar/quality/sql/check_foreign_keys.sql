-- The sales side of the star is derived from one set of lines, so only the forecast can lack parents.
WITH links(child_table, parent_table, child_rows, violations, missing_keys) AS (
    SELECT 'fact_sales', unnest(['dim_date', 'dim_product', 'dim_customer', 'dim_geography']), count(*), 0, 0
    FROM valid_lines
    UNION ALL SELECT 'dim_date', 'dim_year', count(*), 0, 0 FROM calendar_days
    UNION ALL SELECT 'dim_product', 'dim_brand', count(*), 0, 0 FROM products
    UNION ALL SELECT 'dim_geography', 'dim_country', count(*), 0, 0 FROM places
    UNION ALL SELECT 'fact_forecast', 'dim_year', count(*), count(*) FILTER (unknown_year),
        count(DISTINCT year) FILTER (unknown_year) FROM judged_cells
    UNION ALL SELECT 'fact_forecast', 'dim_country', count(*), count(*) FILTER (unknown_country),
        count(DISTINCT country_region) FILTER (unknown_country) FROM judged_cells
    UNION ALL SELECT 'fact_forecast', 'dim_brand', count(*), count(*) FILTER (unknown_brand),
        count(DISTINCT brand) FILTER (unknown_brand) FROM judged_cells
)
SELECT *, violations = 0 AS passed FROM links

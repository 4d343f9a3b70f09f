SELECT 'dim_year' AS table_name, year::VARCHAR AS member, NULL::VARCHAR AS continent FROM calendar_years
UNION ALL
SELECT DISTINCT 'dim_brand', brand, NULL FROM valid_lines
UNION ALL
SELECT 'dim_country', country_region, arg_min(continent, record_no) FROM valid_lines GROUP BY ALL

WITH countries AS (
    SELECT country_region, arg_min(continent, record_no) AS continent FROM valid_lines GROUP BY ALL
), actual AS (
    SELECT k.continent, brand,
           sum(amount) FILTER (year = 2009) AS sales, (sum(quantity) FILTER (year = 2009))::BIGINT AS units,
           count(*) FILTER (year = 2009) AS lines, count(DISTINCT customer_key) FILTER (year = 2009) AS buyers,
           sum(amount) FILTER (year = 2008) AS sales_py
    FROM sold JOIN countries k USING (country_region) WHERE year IN (2008, 2009) GROUP BY ALL
), planned AS (
    SELECT continent, brand, sum(forecast) AS forecast
    FROM judged_cells JOIN countries USING (country_region) WHERE year = 2009 AND NOT unknown_brand GROUP BY ALL
)
SELECT continent, brand, sales, units, coalesce(lines, 0) AS order_lines, coalesce(buyers, 0) AS customers,
       sales_py, IF(coalesce(sales, sales_py) IS NULL, NULL, coalesce(sales, 0) - coalesce(sales_py, 0)) AS yoy,
       yoy / sales_py AS yoy_ratio, sales / sum(sales) OVER (PARTITION BY continent) AS sales_share,
       forecast, coalesce(sales, 0) - forecast AS variance, variance / nullif(forecast, 0) AS variance_ratio
FROM actual FULL JOIN planned USING (continent, brand)
WHERE 2009 IN (SELECT year FROM calendar_years)

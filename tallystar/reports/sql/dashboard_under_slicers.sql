WITH chosen AS (
    SELECT * FROM view_lines JOIN view_years USING (view_id, year)
), facts AS (
    SELECT view_id, brand, amount FROM chosen
    UNION ALL BY NAME
    SELECT view_id, brand, forecast FROM view_cells JOIN view_years USING (view_id, year) WHERE NOT below_grain
), best AS (
    SELECT view_id, visual, item, sum(amount) AS sales
    FROM (SELECT view_id, 'product' AS visual, product_key AS item, amount FROM chosen
          UNION ALL SELECT view_id, 'customer', customer_key, amount FROM chosen)
    GROUP BY view_id, visual, item
    QUALIFY row_number() OVER (PARTITION BY view_id, visual ORDER BY sum(amount) DESC, item) <= 10
)
SELECT view_id, visual, item, quarter, category, sales, forecast FROM (
    SELECT view_id, 'kpi' AS visual, 'all' AS item, sum(amount) AS sales, sum(forecast) AS forecast
    FROM slicer_choices LEFT JOIN facts USING (view_id) GROUP BY view_id
    UNION ALL BY NAME
    SELECT view_id, 'trend' AS visual, printf('%04d-%02d', year, month_number) AS item, sum(amount) AS sales
    FROM (SELECT * FROM slicer_choices, calendar_years, range(1, 13) months(month_number))
    LEFT JOIN view_lines USING (view_id, year, month_number) GROUP BY ALL
    UNION ALL BY NAME
    SELECT view_id, 'brand' AS visual, brand AS item, sum(amount) AS sales, sum(forecast) AS forecast
    FROM facts GROUP BY ALL
    UNION ALL BY NAME
    SELECT view_id, visual, item::VARCHAR AS item, sales FROM best
    UNION ALL BY NAME
    SELECT c.view_id, 'matrix' AS visual, c.customer_key::VARCHAR AS item, quarter, category, sum(amount) AS sales
    FROM chosen c JOIN best b ON b.view_id = c.view_id AND b.visual = 'customer' AND b.item = c.customer_key
    GROUP BY c.view_id, c.customer_key, quarter, category
)

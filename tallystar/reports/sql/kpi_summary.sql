SELECT view_id, sales, units, coalesce(lines, 0) AS order_lines, coalesce(buyers, 0) AS customers, sales_py,
       IF(coalesce(sales, sales_py) IS NULL, NULL, coalesce(sales, 0) - coalesce(sales_py, 0)) AS yoy,
       IF(years = 1, yoy / sales_py, NULL) AS yoy_ratio,
       forecast, coalesce(sales, 0) - forecast AS variance,
       IF(years = 1, variance / nullif(forecast, 0), NULL) AS variance_ratio
FROM slicer_choices
LEFT JOIN (SELECT view_id, count(*) AS years FROM view_years GROUP BY ALL) USING (view_id)
LEFT JOIN (SELECT view_id, sum(amount) AS sales, sum(quantity)::BIGINT AS units, count(*) AS lines,
                  count(DISTINCT customer_key) AS buyers
           FROM view_lines JOIN view_years USING (view_id, year) GROUP BY ALL) USING (view_id)
LEFT JOIN (SELECT l.view_id, sum(amount) AS sales_py
           FROM view_lines l JOIN view_years y ON y.view_id = l.view_id AND y.year - 1 = l.year
           GROUP BY ALL) USING (view_id)
LEFT JOIN (SELECT view_id, sum(forecast) AS forecast
           FROM view_cells JOIN view_years USING (view_id, year) WHERE NOT below_grain
           GROUP BY ALL) USING (view_id)

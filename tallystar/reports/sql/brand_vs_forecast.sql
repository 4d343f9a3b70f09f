SELECT view_id, brand, sales, forecast, coalesce(sales, 0) - forecast AS variance,
       IF(years = 1, variance / nullif(forecast, 0), NULL) AS variance_ratio
FROM (SELECT view_id, brand, sum(amount) AS sales
      FROM view_lines JOIN view_years USING (view_id, year) GROUP BY ALL)
FULL JOIN (SELECT view_id, brand, sum(forecast) AS forecast
           FROM view_cells JOIN view_years USING (view_id, year) WHERE NOT below_grain
           GROUP BY ALL) USING (view_id, brand)
JOIN (SELECT view_id, count(*) AS years FROM view_years GROUP BY ALL) USING (view_id)

SELECT view_id, coalesce(lines, 0) AS order_lines, sales, coalesce(product_count, 0) AS products,
       coalesce(place_count, 0) AS places, coalesce(cells, 0) AS forecast_cells, forecast
FROM slicer_choices
LEFT JOIN (SELECT view_id, count(*) AS lines, sum(amount) AS sales,
                  count(DISTINCT product_key) AS product_count,
                  count(DISTINCT (city, state_province, country_region)) AS place_count
           FROM view_lines JOIN view_years USING (view_id, year) GROUP BY ALL) USING (view_id)
LEFT JOIN (SELECT view_id, count(*) AS cells, sum(forecast) AS forecast FROM view_cells GROUP BY ALL)
  USING (view_id)

SELECT colour, count(DISTINCT product_key) AS products, count(*) AS order_lines,
       sum(quantity)::BIGINT AS units, sum(amount) AS sales
FROM valid_lines JOIN coloured_products USING (product_key) GROUP BY colour

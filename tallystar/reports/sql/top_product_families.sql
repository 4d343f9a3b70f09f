WITH families AS (
    SELECT IF(colour IS NULL, p.product_name, left(p.product_name, -length(colour) - 1)) AS family,
           count(DISTINCT product_key) AS products, sum(amount) AS sales
    FROM valid_lines JOIN coloured_products p USING (product_key) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sales DESC, family)::INT AS sales_rank, *,
       sales / sum(sales) OVER () AS sales_share
FROM families QUALIFY sales_rank <= 10

WITH segments AS (
    SELECT customer_name IS NOT NULL AS has_name, count(DISTINCT customer_key) AS customers,
           count(*) AS records, coalesce(sum(quantity * net_price::DECIMAL(28, 4)), 0) AS revenue
    FROM sales_extract GROUP BY ALL
)
SELECT *,
       round_even(1000 * customers / nullif(sum(customers) OVER (), 0), 0) / 10 AS customers_pct,
       round_even(1000 * records / sum(records) OVER (), 0) / 10 AS records_pct,
       round_even(1000 * revenue / nullif(sum(revenue) OVER (), 0), 0) / 10 AS revenue_pct,
       round_even(revenue / nullif(customers, 0), 0) AS revenue_per_customer
FROM segments

WITH per_product AS (
    SELECT brand,
           sum(amount) FILTER (year = 2008) AS earlier, sum(amount) FILTER (year = 2009) AS later,
           sum(quantity) FILTER (year = 2008) AS base_units,
           sum(quantity) FILTER (year = 2009) - base_units AS more_units
    FROM sold WHERE year IN (2008, 2009) GROUP BY brand, product_key
), effects AS (
    -- In whole ten-thousandths, as dividing decimals would yield a double.
    SELECT *, ((earlier * 10000)::HUGEINT * more_units // base_units)::DECIMAL(33, 0) * 0.0001 AS volume
    FROM per_product
)
SELECT brand, coalesce(sum(earlier), 0) AS sales_py,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_products,
       coalesce(-sum(earlier) FILTER (later IS NULL), 0) AS lost_products,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) AS price_effect,
       coalesce(sum(later), 0) AS sales, sales - sales_py AS yoy
FROM effects GROUP BY brand

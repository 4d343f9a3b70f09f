"""SQL queries over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.loading.full_load import load_extracts, open_or_load
from tallystar.plans.model import Star
from tallystar.sources.releases import publish_tables

REVENUE_BY_YEAR_SQL = """
WITH years AS (
    SELECT d.year, sum(f.order_lines) AS order_lines, sum(f.sales) AS sales
    FROM (SELECT order_date, count(*) AS order_lines, sum(sales_amount) AS sales
          FROM fact_sales GROUP BY order_date) f
    JOIN dim_date d ON d.calendar_date = f.order_date
    GROUP BY d.year
), periods AS (
    SELECT string(year) AS period, order_lines, sales FROM years
    UNION ALL
    SELECT 'total', coalesce(sum(order_lines), 0), sum(sales) FROM years
)
SELECT period, order_lines, sales, CAST(sales AS decimal(38,2)) AS sales_rounded FROM periods
"""

BRAND_SCORECARD_SQL = """
WITH sold AS (
    SELECT f.year, p.brand, count(*) AS products, sum(f.sales) AS sales
    FROM (SELECT year(order_date) AS year, product_key, sum(sales_amount) AS sales FROM fact_sales GROUP BY ALL) f
    JOIN dim_product p USING (product_key)
    GROUP BY ALL
), planned AS (
    SELECT year, brand, sum(forecast_amount) AS forecast FROM fact_forecast GROUP BY ALL
)
SELECT year, brand, coalesce(products, 0) AS products, sales, forecast
FROM sold FULL JOIN planned USING (year, brand)
"""


def run_sql(star: Star, query: str, output: str | None = None) -> DataFrame:
    """Run a SQL query against the nine tables. If ``output`` is set, publish the result there as ``result``.

    The tables remain registered as temporary views in the session.
    """
    for name, table in star.items():
        table.createOrReplaceTempView(name)
    spark = star["fact_sales"].sparkSession
    result = spark.sql(query)
    return (
        publish_tables(spark, {"result": result}, output)["result"]
        if output
        else result
    )


def published_revenue_by_year(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema and query it for revenue per calendar year and in total."""
    return run_sql(load_extracts(spark, data_dir, location).tables, REVENUE_BY_YEAR_SQL)


def star_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    query: str = BRAND_SCORECARD_SQL,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL query against the star schema at ``location``, running a load first if none exists.

    The default query returns the number of products sold, sales and forecast by brand and year.
    """
    return run_sql(open_or_load(spark, data_dir, location).tables, query, output)

"""Reports comparing actual sales with the forecast.

The two fact tables have different grains. A row-level join would duplicate forecast values, so each
is aggregated to the report's grain first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, grouping_id, lit

from tallystar.functions.numbers import sum_columns
from tallystar.operators.frames import union_all
from tallystar.plans.mart import Mart
from tallystar.plans.measures import join_sales_and_forecast, with_variance
from tallystar.plans.model import FORECAST_GRAIN


def compute_variance_at_forecast_grain(mart: Mart) -> DataFrame:
    """Return sales, forecast and variance for each year, country and brand in either fact table."""
    return with_variance(join_sales_and_forecast(mart, FORECAST_GRAIN))


def compute_variance_subtotals(mart: Mart) -> DataFrame:
    """Compute the variance for every subtotal of year, country and brand within the calendar's years.

    The ratio is null for multi-year subtotals, because the forecast may cover only some of the years.
    """
    summary = mart.summarise(FORECAST_GRAIN)
    years = summary.years
    joined_df = join_sales_and_forecast(summary, FORECAST_GRAIN).filter(
        col("year").between(years.start, years.stop - 1)
    )
    cube_df = joined_df.cube(*FORECAST_GRAIN).agg(
        *sum_columns("sales", "forecast"), grouping_id().alias("level")
    )
    subtotals_df = cube_df.filter("level > 0").drop("level")
    return with_variance(
        subtotals_df, comparable=f"year IS NOT NULL OR {len(years) == 1}"
    )


def compute_year_variance(mart: Mart, year: int) -> DataFrame:
    """Return exactly one row comparing a year's total sales with its forecast."""
    totals_df = join_sales_and_forecast(mart, [], {"year": [year]})
    return with_variance(totals_df.select(lit(year).alias("year"), "*"))


def compute_variance_by_country(mart: Mart, year: int) -> DataFrame:
    """Compute the forecast variance per country and flag targets below prior-year sales."""
    yearly_df = join_sales_and_forecast(
        mart, ["country_region", "year"], {"year": [year - 1, year]}
    )
    countries_df = yearly_df.groupBy("country_region").agg(
        expr(f"sum(IF(year = {year:d}, sales, NULL)) AS sales"),
        expr(f"sum(IF(year < {year:d}, sales, NULL)) AS sales_py"),
        expr(f"sum(IF(year = {year:d}, forecast, NULL)) AS forecast"),
    )
    active_df = countries_df.dropna(how="all", subset=["sales", "sales_py", "forecast"])
    return with_variance(active_df).selectExpr(
        "*", "forecast < sales_py AS target_below_py"
    )


def build_country_drill_down(mart: Mart, year: int) -> DataFrame:
    """Aggregate a year's sales by country, state and month. The forecast is not allocated below country level."""
    year_filter = {"year": [year]}
    country, state, month = keys = ["country_region", "state_province", "month_number"]
    facts_df = union_all(
        [mart.sales_by(keys, year_filter), mart.forecast_by([country], year_filter)]
    )
    grain_expr = f"CASE 0 WHEN grouping({state}) THEN 'state' WHEN grouping({month}) THEN 'month' ELSE 'country' END"
    aggregated_df = facts_df.groupingSets(
        [[country], [country, state], [country, month]], *keys
    ).agg(expr(grain_expr).alias("grain"), *sum_columns("sales", "forecast"))
    # Below country level, forecast rows form separate groups with a null state or month; drop those.
    filtered_df = aggregated_df.filter("grain = 'country' OR sales IS NOT NULL")
    return with_variance(filtered_df.select("grain", *keys, "sales", "forecast"))

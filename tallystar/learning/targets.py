"""Statistical sales forecast by country and brand, used as a baseline for the planners' targets.

The history of a single cell (a country-brand pair) is mostly noise, because a few bulk orders can
dominate it. Each cell is therefore forecast as annual total * country share * brand share, where
every factor pools many cells. Trends and cell-level interaction effects are shrunk according to
their signal-to-noise ratio.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, try_divide

from tallystar.functions.numbers import sum_columns, total
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.mart import ExtractMart, Mart
from tallystar.plans.model import REPORT_YEAR
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.workspace import checkpoint

_CELL_KEYS = ["country_region", "brand"]

# Damping exponent for last year's overall growth, only part of which is expected to persist.
_GROWTH_DAMPING = 0.5

# Prior standard deviation of a cell's long-run sales relative to what its country and brand imply.
_CELL_SPREAD = 0.1


class _HistoryStats(NamedTuple):
    """Historical sales total, sales-weighted mean and sum of squared deviations of the year, and dispersion.

    ``noise`` is the dispersion: the variance of a sales total divided by its expected value.
    """

    sales: float
    centre: float
    spread: float
    noise: float


def predict_cell_sales(monthly_df: DataFrame, year: int) -> DataFrame:
    """Return each cell's ``predicted`` sales for ``year``, given its monthly sales in earlier years."""
    monthly_df = monthly_df.withColumn("sales", col("sales").cast("double"))
    yearly_df = checkpoint(
        monthly_df.groupBy("year", *_CELL_KEYS)
        .agg(*sum_columns("sales"))
        .selectExpr(
            "*",
            """sum(sales) OVER (PARTITION BY year, country_region) * sum(sales) OVER (PARTITION BY year, brand)
               / sum(sales) OVER (PARTITION BY year) AS expected""",
        )
    )
    history = _summarize_history(yearly_df, year)
    prior = history.noise / _CELL_SPREAD**2
    cells_df = yearly_df.groupBy(*_CELL_KEYS).agg(
        ((F.sum("sales") + prior) / (F.sum("expected") + prior)).alias("affinity")
    )
    for dimension in _CELL_KEYS:
        cells_df = cells_df.join(
            _project_share(yearly_df, dimension, history, year), dimension
        )
    predicted = expr("affinity * country_region_share * brand_share") * _project_total(
        monthly_df
    )
    return cells_df.select(*_CELL_KEYS, F.round(predicted, 2).alias("predicted"))


def benchmark_targets(mart: Mart, year: int) -> DataFrame:
    """Return prior-year, actual, target and predicted sales for each cell with sales before ``year``."""
    monthly_df = checkpoint(mart.sales_by(["year", "month_number", *_CELL_KEYS]))
    actual_df = monthly_df.groupBy(*_CELL_KEYS).agg(
        total(f"IF(year = {year - 1:d}, sales, NULL)").alias("sales_py"),
        total(f"IF(year = {year:d}, sales, NULL)").alias("sales"),
    )
    predicted_df = predict_cell_sales(monthly_df.filter(col("year") < year), year)
    comparison_df = merge_aggregates(
        [actual_df, mart.forecast_by(_CELL_KEYS, {"year": [year]}), predicted_df],
        _CELL_KEYS,
    )
    return comparison_df.filter("predicted IS NOT NULL")


def learned_forecast_benchmark(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict a year's sales by country and brand from earlier years and compare with the planners' forecast."""
    mart = ExtractMart(
        sales_extract(spark, data_dir), forecast_extract(spark, data_dir)
    )
    return benchmark_targets(mart, year)


def _summarize_history(yearly_df: DataFrame, year: int) -> _HistoryStats:
    sales, weighted_age, weighted_age_sq, dispersion = yearly_df.agg(
        total("sales"),
        total(f"sales * ({year:d} - year)"),
        total(f"sales * pow({year:d} - year, 2)"),
        expr("coalesce(avg(pow(sales - expected, 2) / expected), 0)"),
    ).first()
    mean_age = weighted_age / sales if sales else 0.0
    return _HistoryStats(
        sales, year - mean_age, weighted_age_sq - mean_age * weighted_age, dispersion
    )


def _project_share(
    yearly_df: DataFrame, dimension: str, history: _HistoryStats, year: int
) -> DataFrame:
    """Extrapolate each dimension member's sales share along its linear trend, shrinking the trend towards zero."""
    members_df = yearly_df.groupBy(dimension).agg(
        (F.sum("sales") / history.sales).alias("level"),
        F.sum(col("sales") * (col("year") - history.centre)).alias("drift"),
    )
    if history.spread <= 1e-9 * history.sales:
        return members_df.select(dimension, col("level").alias(f"{dimension}_share"))
    level = col("level")
    trend = col("drift") / history.spread / level
    noise_var = history.noise / history.spread / level
    signal_var = members_df.agg(
        greatest(F.sum(level * (trend * trend - noise_var)), lit(0.0))
    ).scalar()
    shrunk_trend = (
        coalesce(try_divide(signal_var, signal_var + noise_var), lit(0.0)) * trend
    )
    share = level * greatest(1 + shrunk_trend * (year - history.centre), lit(0.0))
    return members_df.select(dimension, share.alias(f"{dimension}_share"))


def _project_total(monthly_df: DataFrame) -> float:
    """Scale the latest year's sales by damped year-over-year growth, measured on months with sales in both years."""
    latest_year = monthly_df.agg(F.max("year")).scalar()
    yoy_df = (
        monthly_df.withColumn("age", latest_year - col("year"))
        .groupBy("month_number")
        .agg(
            expr("sum(IF(age = 0, sales, NULL)) AS now"),
            expr("sum(IF(age = 1, sales, NULL)) AS earlier"),
        )
    )
    sales, growth = yoy_df.agg(
        total("now"),
        expr(
            "coalesce(sum(IF(earlier > 0, now, NULL)) / sum(IF(now > 0, earlier, NULL)), 1)"
        ),
    ).first()
    return sales * growth**_GROWTH_DAMPING

"""Forecast attainment: each country's cumulative sales against its static yearly forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.numbers import ratio, sum_columns, total
from tallystar.operators.frames import empty, union_all
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.sources.extracts import forecast_extract
from tallystar.sources.releases import Releases, publish_tables, read_published
from tallystar.streaming.runtime import (
    SMALL_STATE_CONF,
    await_queries,
    replay_extract,
    start,
)
from tallystar.workspace import new_scratch_dir, stage

_KEY = ("year", "country_region")


def read_attainment(spark: SparkSession, location: str) -> DataFrame:
    """Read the published attainment per year and country."""
    return read_published(spark, f"{location}/attainment", "attainment")


def start_attainment(
    sales: DataFrame, forecast: DataFrame, location: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Publish the small attainment table before the first micro-batch and republish it after each one.

    The forecast is combined with running totals rather than order lines, so it is never double-counted across batches.
    """
    spark = sales.sparkSession
    table_path = f"{location}/attainment"
    forecast_totals = stage(
        forecast_cells(forecast)
        .groupBy(*_KEY)
        .agg(F.sum("forecast_amount").alias("forecast")),
        "targets",
    )

    def publish_attainment(totals: DataFrame) -> None:
        sales_vs_forecast = (
            union_all([totals, forecast_totals])
            .groupBy(*_KEY)
            .agg(
                total("order_lines").alias("order_lines"),
                total("sales").alias("sales"),
                F.max("last_order_date").alias("last_order_date"),
                *sum_columns("forecast"),
            )
        )
        attainment = sales_vs_forecast.withColumn(
            "attainment", ratio("sales", "forecast")
        )
        publish_tables(
            totals.sparkSession, {"attainment": attainment.coalesce(1)}, table_path
        )

    running_totals = (
        valid_lines(sales)
        .groupBy(year("order_date").alias("year"), "country_region")
        .agg(
            count("*").alias("order_lines"),
            F.sum("sales_amount").alias("sales"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    if not Releases(spark, table_path).current():
        publish_attainment(empty(spark, running_totals.schema.toDDL()))
    writer = running_totals.writeStream.outputMode("complete").foreachBatch(
        lambda totals, _: publish_attainment(totals)
    )
    return [
        start(
            spark,
            writer,
            f"{location}/checkpoints/attainment",
            interval,
            SMALL_STATE_CONF,
        )
    ]


def stream_forecast_attainment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the sales extract and return forecast attainment per year and country."""
    location = location or new_scratch_dir(spark, "stream")
    sales = replay_extract(spark, data_dir, location)
    await_queries(*start_attainment(sales, forecast_extract(spark, data_dir), location))
    return read_attainment(spark, location)

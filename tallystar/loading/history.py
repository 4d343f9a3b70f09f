"""Type 2 SCD history of customer locations. The star schema stores one location per order line and no history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, min_by, struct

from tallystar.functions.numbers import sum_columns
from tallystar.operators.joins import lookup
from tallystar.plans.dimensions import line_aggregates
from tallystar.plans.lines import valid_lines
from tallystar.plans.model import GEOGRAPHY_COLUMNS
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import publish_tables
from tallystar.workspace import new_scratch_dir, scratch_scope, stage

_CUSTOMER_DAY_KEYS = ("customer_key", "order_date")


def publish_place_history(lines: DataFrame, location: str) -> dict[str, DataFrame]:
    """Publish ``place_history`` and ``versioned_lines``, which tags each valid line with its ``version_no``.

    A customer's first line of the day determines their location for that day. A version covers consecutive
    order dates at one location, from ``valid_from`` (inclusive) to the next version's start (exclusive).
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        customer_days = stage(_assign_daily_versions(lines), "customer-days")
        version_columns = ["customer_key", "version_no", *GEOGRAPHY_COLUMNS]
        versions = customer_days.groupBy(*version_columns).agg(
            F.min("order_date").alias("valid_from"),
            *sum_columns("order_lines", "sales"),
        )
        valid_to = lead("valid_from").over(
            Window.partitionBy("customer_key").orderBy("version_no")
        )
        key_counts = customer_days.selectExpr(
            *_CUSTOMER_DAY_KEYS, "order_lines AS count"
        )
        tables = {
            "place_history": versions.select(
                *version_columns,
                "valid_from",
                valid_to.alias("valid_to"),
                "order_lines",
                "sales",
            ),
            "versioned_lines": lookup(
                lines,
                customer_days.select(*_CUSTOMER_DAY_KEYS, "version_no"),
                _CUSTOMER_DAY_KEYS,
                key_counts=key_counts,
                stored=True,
            ),
        }
        return publish_tables(spark, tables, location)


def customer_place_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and return customer location history, with validity dates, line count and sales per version."""
    lines = valid_lines(sales_extract(spark, data_dir))
    return publish_place_history(lines, location or new_scratch_dir(spark, "history"))[
        "place_history"
    ]


def _assign_daily_versions(lines: DataFrame) -> DataFrame:
    """Assign a location version to each customer and order date.

    Lines are aggregated by day first, so even the largest customer's window has at most one row per date.
    """
    customer_days = (
        lines.groupBy(*_CUSTOMER_DAY_KEYS, *GEOGRAPHY_COLUMNS)
        .agg(*line_aggregates())
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(
            min_by(struct(*GEOGRAPHY_COLUMNS), "record_no").alias("place"),
            *sum_columns("order_lines", "sales"),
        )
    )
    customer_window = Window.partitionBy("customer_key").orderBy("order_date")
    flagged_days = customer_days.withColumn(
        "moved", ~col("place").eqNullSafe(lag("place").over(customer_window))
    )
    version_no = count_if("moved").over(customer_window).cast("int").alias("version_no")
    return flagged_days.select(
        *_CUSTOMER_DAY_KEYS, version_no, "place.*", "order_lines", "sales"
    )

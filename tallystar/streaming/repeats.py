"""Monitoring of duplicate order lines per month. Duplicates are reported but never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.numbers import sum_columns
from tallystar.operators.frames import union_all
from tallystar.plans.lines import valid_lines
from tallystar.sources.releases import Releases
from tallystar.streaming.runtime import (
    LARGE_STATE_CONF,
    await_queries,
    replay_extract,
    start,
)
from tallystar.workspace import new_scratch_dir

_SCHEMA = (
    "order_month string, order_lines bigint, sales decimal(38,4),"
    " distinct_lines bigint, distinct_sales decimal(38,4)"
)


def read_duplicate_stats(spark: SparkSession, location: str) -> DataFrame:
    """Read the total, distinct and duplicate line counts and the duplicated sales amount per month."""
    return (
        Releases(spark, f"{location}/repeats")
        .read(_SCHEMA)
        .selectExpr(
            "order_month",
            "order_lines",
            "distinct_lines",
            "order_lines - distinct_lines AS surplus_lines",
            "sales - distinct_sales AS surplus_sales",
        )
    )


def start_repeat_monitor(
    sales: DataFrame, location: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain monthly duplicate statistics, detecting duplicates across any number of micro-batches.

    The state holds one row per month and one per distinct line, keyed by its SHA-256 hash. It uses an
    aggregation rather than ``dropDuplicates``, so duplicates are combined before the shuffle and a heavily
    duplicated line cannot cause skew. A line is new if it was first seen in the current batch.
    """
    spark = sales.sparkSession
    releases = Releases(spark, f"{location}/repeats")
    lines = valid_lines(sales).drop("record_no")
    running_stats = (
        lines.selectExpr(
            "trunc(order_date, 'month') AS month",
            "unhex(sha2(to_json(struct(*)), 256)) AS line",
            "sales_amount",
            "current_timestamp() AS batch_time",
        )
        .groupingSets([["month"], ["month", "line"]], "month", "line")
        .agg(
            count("*").alias("order_lines"),
            F.sum("sales_amount").alias("sales"),
            F.max("sales_amount").alias("amount"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if releases.last_number() > batch_id:
            # This batch is already published, but it must still be executed to advance the state store.
            updates.write.format("noop").mode("append").save()
            return
        monthly_stats = _merge_monthly_changes(releases.read(_SCHEMA), updates)
        with releases.publish(number=batch_id + 1) as folder:
            monthly_stats.coalesce(1).write.parquet(folder)

    writer = running_stats.writeStream.outputMode("update").foreachBatch(process_batch)
    return [
        start(
            spark, writer, f"{location}/checkpoints/repeats", interval, LARGE_STATE_CONF
        )
    ]


def stream_repeat_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the sales extract through the duplicate monitor and return the monthly statistics."""
    location = location or new_scratch_dir(spark, "stream")
    await_queries(
        *start_repeat_monitor(replay_extract(spark, data_dir, location), location)
    )
    return read_duplicate_stats(spark, location)


def _merge_monthly_changes(stored_stats: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a micro-batch's updates into the stored monthly statistics.

    Month-level rows hold running totals that never decrease, so the maximum is the latest value.
    Newly seen lines are added to the distinct totals.
    """
    changes = updates.filter("line IS NULL OR is_new").selectExpr(
        "left(string(month), 7) AS order_month",
        "IF(line IS NULL, order_lines, NULL) AS order_lines",
        "IF(line IS NULL, sales, NULL) AS sales",
        "IF(line IS NULL, 0, 1) AS distinct_lines",
        "IF(line IS NULL, 0, amount) AS distinct_sales",
    )
    return (
        union_all([changes, stored_stats])
        .groupBy("order_month")
        .agg(
            F.max("order_lines").alias("order_lines"),
            F.max("sales").alias("sales"),
            *sum_columns("distinct_lines", "distinct_sales"),
        )
    )

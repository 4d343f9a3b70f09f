"""Daily sales per country, updated as late order lines arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallystar.concurrency import run_concurrently
from tallystar.operators.cleaning import derive_amount, parse_dates, trim_text
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.lines import validate_lines
from tallystar.sources.extracts import SCHEMAS
from tallystar.sources.releases import Releases
from tallystar.streaming.runtime import await_queries, replay_extract, start
from tallystar.streaming.upserts import UpsertTable
from tallystar.workspace import new_scratch_dir, scratch_scope, stage

_KEY = ["order_date", "country_region"]
_SCHEMA = "order_date date, country_region string, order_lines bigint, units bigint, sales decimal(38,4)"
_QUARANTINE_SCHEMA = (
    f"{SCHEMAS['sales_extract']}, reason string, column_name string, copies bigint"
)


def get_daily_sales_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the upsert table that stores the daily sales aggregates."""
    return UpsertTable(spark, f"{location}/daily_sales", _SCHEMA, _KEY)


def read_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw invalid lines with their ``reason``, ``column_name`` and per-batch occurrence count (``copies``)."""
    return Releases(spark, f"{location}/quarantine").read(_QUARANTINE_SCHEMA)


def start_daily_sales(
    sales: DataFrame, location: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the daily totals affected by each micro-batch and quarantine its invalid lines, scanning the batch once.

    The stored table is the only state, so late data is never dropped. Writes are idempotent: both sinks number their
    releases by batch and skip batches already committed, so a batch replayed after a restart is counted once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark):
            outcome = stage(_aggregate_batch(batch_df), "batch")
            run_concurrently(
                spark,
                [
                    partial(write_fn, outcome, location, batch_id)
                    for write_fn in (_upsert_daily_sales, _quarantine_rejects)
                ],
            )

    writer = sales.writeStream.foreachBatch(process_batch)
    return [
        start(
            sales.sparkSession, writer, f"{location}/checkpoints/daily_sales", interval
        )
    ]


def stream_daily_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the sales extract into a table of daily sales per country and return that table."""
    location = location or new_scratch_dir(spark, "stream")
    await_queries(
        *start_daily_sales(replay_extract(spark, data_dir, location), location)
    )
    return get_daily_sales_table(spark, location).read()


def _aggregate_batch(batch_df: DataFrame) -> DataFrame:
    """Aggregate valid lines by day and country, grouping invalid lines separately by their ``rejected`` struct."""
    validated = validate_lines(batch_df)
    rejected = when(col("reason").isNotNull(), struct(*validated.columns)).alias(
        "rejected"
    )
    lines = trim_text(validated.select(*_KEY, "quantity", "net_price", rejected))
    return (
        derive_amount(parse_dates(lines, "order_date"))
        .groupBy(*_KEY, "rejected")
        .agg(
            count("*").alias("order_lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("sales"),
        )
    )


def _upsert_daily_sales(outcome: DataFrame, location: str, batch_id: int) -> None:
    table = get_daily_sales_table(outcome.sparkSession, location)
    if table.batch_count() <= batch_id:
        deltas = (
            outcome.filter("rejected IS NULL")
            .drop("rejected")
            .withColumn("changed", lit(1))
        )
        table.upsert(
            merge_aggregates([deltas, table.read()], _KEY)
            .filter("changed > 0")
            .drop("changed")
        )


def _quarantine_rejects(outcome: DataFrame, location: str, batch_id: int) -> None:
    releases = Releases(outcome.sparkSession, f"{location}/quarantine")
    if releases.last_number() <= batch_id:
        with releases.publish(increment=True, number=batch_id + 1) as folder:
            outcome.dropna(subset=["rejected"]).selectExpr(
                "rejected.*", "order_lines AS copies"
            ).write.parquet(folder)

"""Streaming ingestion of sales files from a landing directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from tallystar.deliveries.reading import read_deliveries
from tallystar.functions.numbers import total
from tallystar.operators.cleaning import derive_amount, parse_dates, trim_text
from tallystar.session import session_settings
from tallystar.sources.extracts import SALES_FIELDS, build_schema
from tallystar.sources.json_arrays import (
    read_entries,
    select_records,
    select_unreadable_files,
)
from tallystar.sources.landing import (
    land_files,
    read_landed_files,
    get_listing_conf,
    coalesce_small_files,
    count_sealed_bundles,
    get_watch_glob,
)
from tallystar.streaming.runtime import await_queries, create_file_stream_reader, start
from tallystar.workspace import new_scratch_dir

_SCHEMA = f"file_id bigint, readable boolean, json_text string, record_pos int, {build_schema(SALES_FIELDS)}"

# Allowing more concurrent writers than sink partitions avoids a per-task sort on the partition column.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def read_ingested_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw ingested records with their source file and position."""
    return select_records(_read_ingest_sink(spark, location))


def quarantined_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the files that could not be parsed, with their raw text."""
    return select_unreadable_files(
        _read_ingest_sink(spark, location).select("file_id", "readable", "json_text")
    )


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    location: str,
    interval: str | None = None,
    files_per_batch: int = 100_000,
) -> list[StreamingQuery]:
    """Append the records of every file that lands in ``folder``, and quarantine unreadable files.

    Both go to separate partitions of a single file sink, so each file is parsed once and its result is committed
    exactly once. A sealed bundle is ingested atomically and counts as one file toward ``files_per_batch``.
    """
    files = coalesce_small_files(
        read_landed_files(
            create_file_stream_reader(spark, files_per_batch),
            get_watch_glob(spark, folder),
        ),
        files_per_batch,
    )
    writer = (
        read_entries(files, SALES_FIELDS)
        .writeStream.format("parquet")
        .partitionBy("readable")
    )
    return [
        start(
            spark,
            writer.option("path", f"{location}/files"),
            f"{location}/checkpoints/files",
            interval,
        )
    ]


def ingest_files(
    spark: SparkSession,
    folder: str,
    location: str,
    interval: str | None = None,
    files_per_batch: int = 100_000,
) -> None:
    """Run :func:`start_file_ingest` and block until the query terminates."""
    with session_settings(spark, get_listing_conf(spark) | _CONCURRENT_WRITER_CONF):
        await_queries(
            *start_file_ingest(spark, folder, location, interval, files_per_batch)
        )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Land the sales deliveries, ingest them as a stream, and aggregate the ingested records by order month."""
    location = location or new_scratch_dir(spark, "stream")
    landing_dir = f"{location}/landing"
    deliveries = read_deliveries(spark, data_dir, "sales")
    land_files(deliveries, landing_dir)
    source_file_count = count_sealed_bundles(spark, landing_dir) or deliveries.count()
    ingest_files(
        spark,
        landing_dir,
        location,
        files_per_batch=math.ceil(source_file_count / num_batches),
    )

    records = trim_text(read_ingested_records(spark, location), ["order_date"])
    order_month = expr(
        "coalesce(left(string(order_date), 7), 'unknown') AS order_month"
    )
    return (
        derive_amount(parse_dates(records, "order_date"))
        .groupBy(order_month)
        .agg(
            count_distinct("file_id").alias("files"),
            count("*").alias("records"),
            total("quantity").alias("units"),
            total("sales_amount").alias("sales"),
        )
    )


def _read_ingest_sink(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{location}/files")

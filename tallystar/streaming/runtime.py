"""Helpers for creating streaming sources and for starting and awaiting queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallystar.operators.sizing import count_input_files
from tallystar.session import session_settings
from tallystar.sources.extracts import SCHEMAS, input_path, sales_extract
from tallystar.sources.releases import Releases

# For state of a few thousand rows: use few partitions, since each writes a state file per micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# For state that grows with the data: store it on disk in RocksDB and upload only the changelog per micro-batch.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A replayed batch is split into up to one file per core, provided each file has at least this many rows.
_MIN_ROWS_PER_FILE = 25_000

_query_start_lock = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that accepts old files.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_sales_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw order lines from the Parquet files that arrive in ``source_dir``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["sales_extract"])
        .parquet(source_dir)
    )


def replay_extract(
    spark: SparkSession, data_dir: str, location: str, num_batches: int = 3
) -> DataFrame:
    """Replay the full sales extract as a stream of several micro-batches, for backfilling a table.

    An extract with enough files is streamed in place. Otherwise it is first split into files under
    ``location``. The split happens only once, so a resumed replay reads the same files.
    """
    sales = sales_extract(spark, data_dir)
    source_dir = input_path(data_dir, "sales_extract")
    file_count = count_input_files(sales)
    if file_count < num_batches:
        replay_releases = Releases(spark, f"{location}/replay")
        if not replay_releases.current():
            rows_per_batch = math.ceil(sales.count() / num_batches)
            files_per_batch = (
                min(
                    spark.sparkContext.defaultParallelism,
                    rows_per_batch // _MIN_ROWS_PER_FILE,
                )
                or 1
            )
            with replay_releases.publish() as folder:
                sales.write.option(
                    "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
                ).parquet(folder)
        source_dir = replay_releases.latest()
        file_count = count_input_files(replay_releases.read(SCHEMAS["sales_extract"]))
    return read_sales_stream(spark, source_dir, math.ceil(file_count / num_batches))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if none is given, processes the available data and stops.

    A query copies the session config when it starts, so ``state_conf`` applies to this query only.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, session_settings(spark, state_conf or {}):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()

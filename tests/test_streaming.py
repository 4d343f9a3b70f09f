"""Streaming tests for late data, restarts, and failures between writing a batch and committing its checkpoint."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.sources import filesystem
from tallystar.streaming import (
    attainment,
    customers,
    daily_sales,
    files,
    repeats,
    upserts,
)
from tallystar.streaming.runtime import (
    await_queries,
    replay_extract,
    read_sales_stream,
    start,
)
from tests.helpers import rows
from tests.samples import (
    SHOP_FORECAST,
    make_arrow_table,
    as_json,
    make_df,
    line,
    with_record_numbers,
)


class StreamHarness:
    """Run streaming queries against a temporary input directory and output location."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.inbox = folder / "inbox"
        self.location = str(folder / "stream")
        self.inbox.mkdir()

    def run(self, start_stream, lines=()):
        if lines:
            filename = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(lines, "sales_extract"), self.inbox / filename
            )
        queries = start_stream(
            read_sales_stream(self.spark, str(self.inbox)), self.location
        )
        await_queries(*queries)
        return queries

    def crash_and_resume(self, start_stream, lines):
        """Inject a failure right after the batch's table is published, then restart to replay the batch."""

        def publish_then_fail(*args, write_text=filesystem.write_text):
            write_text(*args)
            raise OSError("stopped")

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(filesystem, "write_text", publish_then_fail)
            self.run(start_stream, lines)
        self.run(start_stream)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return StreamHarness(session, tmp_path, monkeypatch)


def test_late_record_updates_daily_totals_exactly_once(spark, feed):
    feed.run(
        daily_sales.start_daily_sales,
        with_record_numbers([line("1/1/2008"), line("6/1/2009")]),
    )
    feed.crash_and_resume(
        daily_sales.start_daily_sales,
        with_record_numbers([line("01/01/2008", units=2), line("n/a")], 3),
    )
    assert rows(daily_sales.get_daily_sales_table(spark, feed.location).read()) == [
        (date(2008, 1, 1), "United States", 2, 3, 30),
        (date(2009, 6, 1), "United States", 1, 1, 10),
    ]
    assert rows(
        daily_sales.read_quarantined_lines(spark, feed.location).select(
            "record_no", "reason"
        )
    ) == [(4, "bad_date")]


def test_daily_sales_reads_each_batch_once(feed):
    queries = feed.run(
        daily_sales.start_daily_sales,
        with_record_numbers([line(), line(), line("n/a")]),
    )
    assert (
        sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )
        == 3
    )


def test_replaying_fully_written_batch_is_idempotent(spark, feed):
    def write_then_fail(*args, run_writes=daily_sales.run_concurrently):
        run_writes(*args)
        raise OSError("stopped")

    valid, invalid = with_record_numbers([line("1/1/2008"), line("1/1/2008", units=0)])
    with feed.monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(daily_sales, "run_concurrently", write_then_fail)
        feed.run(daily_sales.start_daily_sales, [valid, invalid, invalid])
    feed.run(daily_sales.start_daily_sales)
    daily_df = daily_sales.get_daily_sales_table(spark, feed.location).read()
    assert rows(daily_df) == [(date(2008, 1, 1), "United States", 1, 1, 10)]
    quarantined_df = daily_sales.read_quarantined_lines(spark, feed.location)
    assert rows(quarantined_df.select("order_date", "column_name", "copies")) == [
        ("1/1/2008", "quantity", 2)
    ]


def test_forecast_is_available_at_startup_and_constant_across_batches(spark, feed):
    def start_stream(sales_df, location):
        return attainment.start_attainment(
            sales_df, make_df(feed.spark, SHOP_FORECAST, "forecast_extract"), location
        )

    feed.run(start_stream)
    assert rows(
        attainment.read_attainment(spark, feed.location).select("sales", "forecast")
    ) == [(0, 150), (0, 170)]
    feed.run(start_stream, with_record_numbers([line("6/1/2009", price="50")]))
    feed.crash_and_resume(
        start_stream, with_record_numbers([line("1/1/2009", price="25")], 2)
    )
    assert rows(attainment.read_attainment(spark, feed.location)) == [
        (2009, "Germany", 0, 0, None, 170, 0),
        (2009, "United States", 2, 75, date(2009, 6, 1), 150, 0.5),
    ]


def test_customer_labels_update_as_name_collisions_appear_and_resolve(spark, feed):
    def read_labels():
        return rows(
            customers.read_customers(spark, feed.location).select(
                "customer_label", "order_lines"
            )
        )

    feed.run(
        customers.start_customer_upsert, with_record_numbers([line(customer=10)], 5)
    )
    assert read_labels() == [("Lee, Sam", 1)]
    feed.run(
        customers.start_customer_upsert, with_record_numbers([line(customer=11)], 9)
    )
    assert read_labels() == [("Lee, Sam (11010)", 1), ("Lee, Sam (11011)", 1)]
    feed.crash_and_resume(
        customers.start_customer_upsert,
        with_record_numbers([line(customer=11, customer_name="Ray, Kim")], 1),
    )
    assert read_labels() == [("Lee, Sam", 1), ("Ray, Kim", 2)]


def test_detects_duplicates_across_restarts(spark, feed):
    feed.run(
        repeats.start_repeat_monitor,
        with_record_numbers([line(), line(), line("1/1/2008")]),
    )
    second_batch = [
        line(" 06/01/2009", color="Red"),
        line(education=None),
        line(education=""),
    ]
    feed.crash_and_resume(
        repeats.start_repeat_monitor, with_record_numbers(second_batch, 4)
    )
    feed.run(
        repeats.start_repeat_monitor, with_record_numbers([line(education=None)], 7)
    )
    assert rows(repeats.read_duplicate_stats(spark, feed.location)) == [
        ("2008-01", 1, 1, 0, 0),
        ("2009-06", 6, 3, 3, 30),
    ]


def test_ingests_each_file_once_regardless_of_age(spark, feed):
    (feed.inbox / "1.json").write_text(as_json([line(), line()]))
    (feed.inbox / "2.json").write_text("[{")
    files.ingest_files(spark, str(feed.inbox), feed.location)
    (feed.inbox / "3.json").write_text(as_json([line()]))
    os.utime(feed.inbox / "3.json", (10**9, 10**9))
    files.ingest_files(spark, str(feed.inbox), feed.location)
    records_df = files.read_ingested_records(spark, feed.location)
    assert rows(records_df.select("file_id", "record_pos")) == [(1, 1), (1, 2), (3, 1)]
    assert rows(files.quarantined_files(spark, feed.location)) == [(2, "[{")]


def test_extract_replays_once_in_micro_batches(spark, shop_dir, tmp_path):
    batch_sizes = []
    for _ in range(2):
        replay_df = replay_extract(spark, shop_dir, str(tmp_path))
        writer = replay_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        await_queries(start(spark, writer, str(tmp_path / "checkpoint")))
    assert batch_sizes == [3, 3, 3]


def test_snapshot_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "_BATCHES_PER_SNAPSHOT", 2)
    schema = "key int, value string"
    table = upserts.UpsertTable(spark, str(tmp_path), schema, ["key"])
    for batch in ([(1, "a"), (2, "a")], [(2, "b")], [(3, "a")], [(3, None)]):
        table.upsert(make_df(spark, batch, schema))
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, None)]
    assert rows(table.read(make_df(spark, [(2,), (9,)], "key int"))) == [(2, "b")]
    assert not any("0000000001" in file for file in table.read().inputFiles())


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_BATCHES_PER_SNAPSHOT", 2)
    schema = "key int, value string"
    table = upserts.UpsertTable(spark, str(tmp_path), schema, ["key"], buckets=8)
    for batch in ([(key, "a") for key in range(200)], [(7, "b")], [(7, "c")]):
        table.upsert(make_df(spark, batch, schema))
    assert rows(table.read()) == [(key, "c" if key == 7 else "a") for key in range(200)]
    (bucket_file,) = table.read(make_df(spark, [(7,)], "key int")).inputFiles()
    assert "0000000003" in bucket_file and spark.read.parquet(bucket_file).count() < 50


def test_customer_label_keeps_code_suffix_until_name_is_unique(spark, feed):
    def upsert_and_read_labels(first_record_no, *lines):
        feed.run(
            customers.start_customer_upsert, with_record_numbers(lines, first_record_no)
        )
        return [
            row.customer_label
            for row in sorted(customers.read_customers(spark, feed.location).collect())
        ]

    blank_name_lines = [
        line(customer_key=key, customer_code=str(key), customer_name="")
        for key in (1, 2, 3)
    ]
    assert upsert_and_read_labels(10, *blank_name_lines) == [" (1)", " (2)", " (3)"]
    assert upsert_and_read_labels(1, blank_name_lines[0] | {"customer_name": None}) == [
        "Unknown 1",
        " (2)",
        " (3)",
    ]
    assert upsert_and_read_labels(
        2, blank_name_lines[2] | {"customer_name": "Ray"}
    ) == ["Unknown 1", "", "Ray"]

"""File-level upserts for delivered sales: a redelivered file replaces its previous version.

Each batch appends its new readable deliveries to a ledger and stores the records of those that are
the latest version of their file name at that point. Reads return only records of the ledger's latest
versions, so files are replaced atomically and storage is append-only.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallystar.deliveries.reading import read_deliveries
from tallystar.operators.cleaning import derive_amount
from tallystar.operators.joins import lookup
from tallystar.sources.extracts import SALES_FIELDS, build_schema
from tallystar.sources.json_arrays import read_entries, select_records
from tallystar.sources.releases import Releases, write_table
from tallystar.workspace import new_scratch_dir, scratch_scope, stage

_SCHEMAS = {
    "ledger": "file_id bigint, file_name string, delivered_at timestamp_ntz",
    "records": f"file_id bigint, record_pos int, {build_schema(SALES_FIELDS)}",
}


class DeliveredSales:
    """The delivered sales table at ``location``. Upserts are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._releases = Releases(spark, location)

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert deliveries not yet in the ledger. Unreadable files never replace an existing version."""
        release_number = self._releases.last_number() + 1
        ledger = self._read("ledger")
        with scratch_scope(self._spark):
            unprocessed = deliveries.join(ledger, "file_id", "left_anti")
            entries = stage(
                read_entries(unprocessed, SALES_FIELDS).filter("readable"), "entries"
            )
            if entries.isEmpty():
                return
            with self._releases.publish(
                increment=True, number=release_number
            ) as release_dir:
                new_files = entries.filter(
                    "record_pos IS NULL OR record_pos = 1"
                ).select(*ledger.columns)
                new_files = write_table(new_files, f"{release_dir}/ledger")
                latest_files = _get_latest_deliveries(ledger.union(new_files)).join(
                    new_files, "file_id", "left_semi"
                )
                records = select_records(entries).drop("file_name", "delivered_at")
                latest_records = lookup(
                    records, latest_files.select("file_id"), ["file_id"], "left_semi"
                )
                write_table(latest_records, f"{release_dir}/records")

    def files(self) -> DataFrame:
        """Return the latest delivery and the number of readable ``versions`` for each file name."""
        return _get_latest_deliveries(self._read("ledger"))

    def records(self) -> DataFrame:
        """Return the records from the latest readable version of each file."""
        return lookup(
            self._read("records"),
            self.files().select("file_id"),
            ["file_id"],
            "left_semi",
        )

    def _read(self, table_name: str) -> DataFrame:
        return self._releases.read(_SCHEMAS[table_name], table_name)


def redelivery_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert all sales deliveries in batches and summarize the resulting table by file name."""
    table = DeliveredSales(spark, location or new_scratch_dir(spark, "delivered-sales"))
    deliveries = read_deliveries(spark, data_dir, "sales")
    min_id, max_id = deliveries.selectExpr("min(file_id)", "max(file_id)").first()
    if min_id is not None:
        batch_bounds = [
            min_id + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        ]
        for start, stop in pairwise(batch_bounds):
            table.apply(deliveries.filter(col("file_id").between(start, stop - 1)))

    file_totals = (
        derive_amount(table.records())
        .groupBy("file_id")
        .agg(count("*").alias("records"), F.sum("sales_amount").alias("sales"))
    )
    files = table.files()
    return files.join(file_totals, "file_id", "left").selectExpr(
        *files.columns, "coalesce(records, 0) AS records", "coalesce(sales, 0) AS sales"
    )


def _get_latest_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by highest ``file_id``."""
    return (
        ledger.groupBy("file_name")
        .agg(
            F.max(struct("delivered_at", "file_id")).alias("newest"),
            count("*").alias("versions"),
        )
        .select("file_name", "newest.file_id", "newest.delivered_at", "versions")
    )

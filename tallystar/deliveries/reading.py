"""Read a directory of delivered files into one table without failing on malformed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.operators.sizing import spread
from tallystar.sources.extracts import FORECAST_FIELDS, SALES_FIELDS, Field, read_input
from tallystar.sources.json_arrays import (
    read_entries,
    select_records,
    select_unreadable_files,
)
from tallystar.sources.landing import land_files, process_landed_files
from tallystar.sources.releases import publish_tables
from tallystar.workspace import new_scratch_dir


def read_deliveries(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return the delivered files of the given ``kind`` (``sales`` or ``forecast``) with their contents."""
    files = read_input(spark, data_dir, "extract_files").filter(col("kind") == kind)
    return spread(files, "file_id").drop("kind")


def read_folder(
    spark: SparkSession,
    landing_dir: str,
    fields: Sequence[Field],
    location: str | None = None,
) -> DataFrame:
    """Return the raw records of every readable file in ``landing_dir``, with source file and position.

    Unreadable files are published at ``location`` as ``unreadable_files``.
    """
    entries = process_landed_files(
        spark, landing_dir, lambda files: read_entries(files, fields)
    )
    publish_tables(
        spark, {"unreadable_files": select_unreadable_files(entries)}, location
    )
    return select_records(entries)


def read_sales_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the sales deliveries to a landing directory and read their records."""
    landing_dir = new_scratch_dir(spark, "landing")
    land_files(read_deliveries(spark, data_dir, "sales"), landing_dir)
    return read_folder(spark, landing_dir, SALES_FIELDS, location)


def read_forecast_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the forecast deliveries to a landing directory and read their records."""
    landing_dir = new_scratch_dir(spark, "landing")
    land_files(read_deliveries(spark, data_dir, "forecast"), landing_dir)
    return read_folder(spark, landing_dir, FORECAST_FIELDS, location)

"""Atomic publishing of multiple tables to one location.

Each run writes a new directory and then creates a single commit marker. Readers resolve releases through the
markers, so they never see partial writes, and output can be replaced without deleting it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.concurrency import run_concurrently
from tallystar.operators.frames import empty
from tallystar.sources import filesystem
from tallystar.workspace import new_scratch_dir

log = logging.getLogger(__name__)

# Streams publish indefinitely, so later markers are sharded into subdirectories; only the newest needs listing.
_MARKERS_PER_SHELF = 1000


class Releases:
    """The numbered releases at a location.

    A full release supersedes all earlier releases, while an incremental release appends to them.
    Concurrent writers to one location are not supported.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)

    def last_number(self) -> int:
        """Return the latest release number, or 0 if nothing has been published."""
        return parse_release_number(next(self._newest_first(), "0"))

    def current(self) -> list[str]:
        """Return the directories of the latest full release and all later increments, oldest first."""
        folders = []
        for folder in self._newest_first():
            folders.append(folder)
            if "-full-" in folder.rpartition("/")[2]:
                break
        return folders[::-1]

    def superseded(self) -> list[str]:
        """Return the directories superseded by a later full release. They can be deleted once no reader uses them."""
        return list(self._newest_first())[len(self.current()) :][::-1]

    def latest(self) -> str:
        """Return the directory of the latest release."""
        for folder in self._newest_first():
            return folder
        raise FileNotFoundError(f"nothing is published at {self.location}")

    def read(self, schema: str, table: str = "") -> DataFrame:
        """Read all current releases, or one ``table`` within them. The result is empty if there are no releases."""
        paths = [f"{folder}/{table}" for folder in self.current()]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty(self.spark, schema)
        )

    @contextmanager
    def publish(
        self, increment: bool = False, number: int | None = None
    ) -> Iterator[str]:
        """Yield a new directory path and commit it as the next release if the block succeeds.

        An increment depends on earlier releases, so it fails if another writer has already reached its ``number``.
        """
        number = number or self.last_number() + 1
        release_type = "increment" if increment else "full"
        name = f"{number:010d}-{release_type}-{uuid.uuid4().hex[:12]}"
        yield f"{self.location}/{name}"
        if increment and self.last_number() >= number:
            raise RuntimeError(
                f"another run published at {self.location} meanwhile; run again"
            )
        shard = (
            f"from-{number - number % _MARKERS_PER_SHELF:010d}/"
            if number >= _MARKERS_PER_SHELF
            else ""
        )
        filesystem.write_text(
            self.spark, f"{self.location}/_committed/{shard}{name}", ""
        )
        log.info("published %s/%s", self.location, name)

    def _newest_first(self, shard: str = "") -> Iterator[str]:
        for name in reversed(
            filesystem.list_names(self.spark, f"{self.location}/_committed/{shard}")
        ):
            yield from (
                self._newest_first(name)
                if name.startswith("from-")
                else [f"{self.location}/{name}"]
            )


def parse_release_number(folder: str) -> int:
    """Parse the release number from a release directory path."""
    return int(folder.rpartition("/")[2].partition("-")[0])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<folder>/<name>`` and read them back."""
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str | None
) -> dict[str, DataFrame]:
    """Atomically publish ``tables`` as a full release and return the written tables.

    If no location is given, a new directory in the shared workspace is used.
    """
    with Releases(
        spark, location or new_scratch_dir(spark, "output")
    ).publish() as folder:
        return write_tables(spark, tables, folder)


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from the latest release at ``location``."""
    return spark.read.parquet(f"{Releases(spark, location).latest()}/{name}")

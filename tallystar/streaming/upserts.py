"""A keyed Parquet table that supports upserts."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64

from tallystar.operators.frames import empty
from tallystar.operators.joins import lookup
from tallystar.sources import filesystem
from tallystar.sources.releases import Releases

# Compact a bucket into a full snapshot after this many batches to limit read amplification.
_BATCHES_PER_SNAPSHOT = 16


class UpsertTable:
    """A merge-on-read table: each batch writes only its changed rows, and reads return the latest row per key.

    Keys are hashed into ``buckets``, whose count is fixed by the first batch. Each release has a manifest mapping every
    bucket to the releases that contain its rows, so a small batch reads and rewrites only the buckets it affects.

    Rows store totals rather than deltas, so replaying a batch after a restart is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: list[str],
        buckets: int = 1,
    ) -> None:
        self._spark = spark
        self._releases = Releases(spark, location)
        self._schema = f"{schema}, _version bigint"
        self._key = key
        self._buckets = buckets

    def batch_count(self) -> int:
        """Return the number of committed upsert batches."""
        return self._releases.last_number()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``, which may be evaluated twice."""
        manifest = self._contents()
        if keys is None:
            versions = self._versions(manifest, range(len(manifest)))
        else:
            candidates = self._versions(manifest, self._buckets_of(keys, len(manifest)))
            versions = lookup(
                candidates, keys.select(*self._key), self._key, "left_semi"
            )
        return self._latest(versions).drop("_version")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. The input must have one row per key.

        If the table has multiple buckets, ``rows`` is evaluated twice.
        """
        version = self._releases.last_number() + 1
        manifest = self._contents()
        affected_buckets = self._buckets_of(rows, len(manifest))
        rows = rows.withColumn("_version", lit(version).cast("bigint"))
        if buckets_to_compact := [
            bucket
            for bucket in affected_buckets
            if len(manifest[bucket]) >= _BATCHES_PER_SNAPSHOT
        ]:
            rows = self._latest(
                rows.unionByName(self._versions(manifest, buckets_to_compact))
            )
        with self._releases.publish(increment=True, number=version) as folder:
            if len(manifest) == 1:
                rows.write.parquet(f"{folder}/bucket=0")
            else:
                bucketed = rows.withColumn(
                    "bucket", self._bucket(len(manifest))
                ).repartition("bucket")
                bucketed.write.parquet(folder, partitionBy="bucket")
            for bucket in affected_buckets:
                manifest[bucket] = [
                    *([] if bucket in buckets_to_compact else manifest[bucket]),
                    folder.rpartition("/")[2],
                ]
            filesystem.write_text(
                self._spark, f"{folder}/buckets.json", json.dumps(manifest)
            )

    def _contents(self) -> list[list[str]]:
        """Load the manifest: for each bucket, the names of the releases that contain its rows."""
        if not self._releases.last_number():
            return [[] for _ in range(self._buckets)]
        return json.loads(
            filesystem.read_text(self._spark, f"{self._releases.latest()}/buckets.json")
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(buckets))

    def _buckets_of(self, rows: DataFrame, buckets: int) -> list[int]:
        return (
            [0]
            if buckets == 1
            else [
                row[0]
                for row in rows.select(self._bucket(buckets)).distinct().collect()
            ]
        )

    def _versions(self, manifest: list[list[str]], buckets: Iterable[int]) -> DataFrame:
        location = self._releases.location
        paths = [
            f"{location}/{release}/bucket={bucket}"
            for bucket in buckets
            for release in manifest[bucket]
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty(self._spark, self._schema)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            column for column in versions.columns if column not in self._key
        ]
        latest_row = max_by(struct(*value_columns), "_version").alias("_row")
        return versions.groupBy(*self._key).agg(latest_row).select(*self._key, "_row.*")

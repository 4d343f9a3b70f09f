"""Tables, load reports, manifest and catalog registration of a published star schema.

A release folder contains ``tables/<name>``, ``reports/<name>``, ``schema.sql`` and, optionally,
``csv/<name>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.text import literal, quoted
from tallystar.operators.frames import empty, union_with_label
from tallystar.plans.model import TABLES, Star, generate_schema_ddl
from tallystar.sources import filesystem
from tallystar.sources.releases import Releases, parse_release_number, write_tables


class PublishedStar:
    """A snapshot of the nine tables, covering one full load and its subsequent incremental merges."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]) -> None:
        self.spark = spark
        self.folders = list(folders)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> PublishedStar:
        """Open the current snapshot at ``location``. Loads that finish later do not affect it."""
        folders = Releases(spark, location).current()
        if not folders:
            raise FileNotFoundError(f"no star is published at {location}")
        return cls(spark, folders)

    @cached_property
    def tables(self) -> Star:
        """The published tables, read with their declared schemas."""
        if not self.folders:
            return {
                name: empty(self.spark, table.schema) for name, table in TABLES.items()
            }
        return {
            name: self.spark.read.schema(table.schema).parquet(*self._paths(name))
            for name, table in TABLES.items()
        }

    def sales_lineage(self) -> DataFrame:
        """Return the sales fact with each row's source ``record_no`` and the ``load_no`` that inserted it."""
        reader = self.spark.read.schema(
            f"{TABLES['fact_sales'].schema}, record_no bigint"
        )
        release_no_expr = "int(substring_index(substring_index(_metadata.file_path, '/', -4), '-', 1))"
        load_no_expr = f"{release_no_expr} - {parse_release_number(self.folders[0]) - 1} AS load_no"
        return reader.parquet(*self._paths("fact_sales")).selectExpr("*", load_no_expr)

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report, such as ``rejected_lines`` or ``closing_checks``."""
        for path in (f"{folder}/reports/{name}" for folder in reversed(self.folders)):
            if filesystem.exists(self.spark, path):
                return self.spark.read.parquet(path)
        raise FileNotFoundError(f"the star has no report {name!r}")

    def manifest(self) -> DataFrame:
        """Return the row count, column count and storage size in bytes of each table."""
        entries = {}
        for name, table in self.tables.items():
            size_bytes = sum(
                filesystem.stored_bytes(self.spark, path) for path in self._paths(name)
            )
            entries[name] = table.selectExpr(
                "count(*) AS row_count",
                f"{len(table.columns)} AS column_count",
                f"{size_bytes}L AS stored_bytes",
            )
        return union_with_label(entries, "table_name")

    def register(self, database: str) -> None:
        """Register this snapshot as external tables in the catalog ``database``, parent tables first.

        Writes a marker file under the location so that later loads and merges keep the database up to date.
        """
        location = self._location
        if not filesystem.exists(
            self.spark, marker_path := f"{location}/_databases/{database}"
        ):
            filesystem.write_text(self.spark, marker_path, "")
        release_names = ",".join(folder.rpartition("/")[2] for folder in self.folders)
        release_glob = (
            f"{location}/{{{release_names}}}"
            if len(self.folders) > 1
            else self.folders[0]
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(location)}"
        )
        for table in TABLES.values():
            qualified_name = f"{quoted(database)}.{table.name}"
            path = literal(f"{release_glob}/tables/{table.name}")
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {path}")
            else:
                self.spark.sql(
                    f"CREATE TABLE {qualified_name} ({table.schema}) USING parquet LOCATION {path}"
                )

    def update_catalog(self, database: str | None = None) -> None:
        """Register this snapshot in ``database`` and in previously registered databases that do not point elsewhere."""
        registered_databases = filesystem.list_names(
            self.spark, f"{self._location}/_databases"
        )
        for name in {
            *filter(self._still_serves, registered_databases),
            *filter(None, [database]),
        }:
            self.register(name)

    def _still_serves(self, database: str) -> bool:
        qualified_name = f"{quoted(database)}.fact_sales"
        if not self.spark.catalog.tableExists(qualified_name):
            return True
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
        }
        return (
            unquote(metadata["Location"]).rsplit("/", 3)[0].replace(":///", ":/")
            == self._location
        )

    @property
    def _location(self) -> str:
        return self.folders[0].rpartition("/")[0]

    def _paths(self, table_name: str) -> list[str]:
        return [f"{folder}/tables/{table_name}" for folder in self.folders]


def write_draft(
    spark: SparkSession, folder: str, star: Star, reports: Mapping[str, DataFrame]
) -> None:
    """Write tables, reports and schema DDL to a release folder that is not yet visible to readers."""
    outputs = {f"tables/{name}": star[name] for name in reversed(TABLES)}
    outputs |= {f"reports/{name}": report for name, report in reports.items()}
    write_tables(spark, outputs, folder)
    filesystem.write_text(spark, f"{folder}/schema.sql", generate_schema_ddl())

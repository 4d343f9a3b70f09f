"""Profile fields to detect schema drift, which can go unnoticed because deliveries declare no schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tallystar.operators.sizing import spread
from tallystar.sources.extracts import read_input
from tallystar.sources.json_arrays import parse_arrays

# Values are parsed as text to support arbitrary nested JSON. An "s" prefix distinguishes strings from other types.
_TAGGED_JSON_SQL = r"""regexp_replace(json_text, r'"((?:[^"\\]++|\\.)*+")', '"s$1')"""
_JSON_TYPE = """
    CASE coalesce(left(content, 1), 'n')
         WHEN 's' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
         WHEN '{' THEN 'object' WHEN '[' THEN 'array' ELSE 'number' END"""


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Return record counts, file counts and first/last seen times per kind, top-level field and JSON type.

    Files that are not a single array of objects are skipped entirely. For duplicate keys in an object,
    the last value is used, matching the record reader. A file has few distinct record schemas, so
    records are pre-aggregated by schema before being exploded into fields.
    """
    file_cols = ("kind", "file_id", "delivered_at")
    schema_counts = (
        parse_arrays(
            deliveries.withColumn("json_text", expr(_TAGGED_JSON_SQL)),
            "map<string, string>",
        )
        .selectExpr(*file_cols, "explode(records) AS record")
        .selectExpr(
            *file_cols,
            "reverse(map_keys(record)) AS names",
            f"reverse(transform(map_values(record), content -> {_JSON_TYPE})) AS types",
        )
        .groupBy(*file_cols, "names", "types")
        .count()
    )
    return (
        schema_counts.selectExpr(
            *file_cols, "count", "names", "posexplode(types) AS (place, json_type)"
        )
        .filter("array_position(names, names[place]) = place + 1")
        .groupBy("kind", expr("substring(names[place], 2) AS field_name"), "json_type")
        .agg(
            F.sum("count").alias("records"),
            count_distinct("file_id").alias("files"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )


def file_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of all deliveries to detect new or missing fields and type changes."""
    return profile_fields(
        spread(read_input(spark, data_dir, "extract_files"), "file_id")
    )

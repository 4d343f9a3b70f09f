"""Split JSON arrays of any size into records in parallel.

A *fragment* is the text up to a closing brace, so a flat record is exactly one fragment. Records whose values contain
braces or nested objects span several fragments; their boundaries are found by counting quotes and braces in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tallystar.errors import DataQualityError
from tallystar.operators.joins import lookup
from tallystar.workspace import stage

# A fragment's position: file path, input split offset, and a row ID that is consecutive within the split.
POSITION_COLUMNS = ("_path", "_split", "_row")

# A missing quote or brace makes the rest of a file look like one record, which could exhaust a task's memory.
MAX_RECORD_BYTES = 32 << 20

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|deflate|bz2|lz4|snappy|zst|zstd)\z"


def read_text_fragments(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Split the files at ``path`` on ``separator``, returning each ``value`` with its position and file size."""
    return spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _row",
        "_metadata.file_size AS _file_bytes",
        "value",
    )


def get_uncompressed_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return each compressed file's uncompressed size as ``_text_bytes``, excluding a trailing opening brace.

    Spark drops a separator at the end of a file, so summing fragment sizes would miss an extra closing brace.
    """
    raw_df = spark.read.text(path, lineSep="{").filter(
        col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    )
    sizes_df = raw_df.selectExpr(
        "_metadata.file_path AS _path", "octet_length(value) + 1 AS bytes"
    )
    return sizes_df.groupBy("_path").agg(expr("sum(bytes) - 1 AS _text_bytes"))


def reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments so that each row ends at a record boundary or at the end of its file."""
    # Once escapes are removed, the segments between quotes alternate between outside and inside string literals.
    segments_expr = r"""split(regexp_replace(value, r'(?s)\\.|[^"{\\]+', ''), '"')"""
    counts_df = fragments_df.withColumn("_stretches", expr(segments_expr)).selectExpr(
        *fragments_df.columns,
        "size(_stretches) - 1 AS _quotes",
        "length(array_join(filter(_stretches, (braces, place) -> place % 2 = 0), '')) AS _even_braces",
        "length(array_join(filter(_stretches, (braces, place) -> place % 2 = 1), '')) AS _odd_braces",
    )
    opening_braces = "IF(_quotes_before % 2 = 0, _even_braces, _odd_braces)"
    closing_braces = "int((_quotes_before + _quotes) % 2 = 0)"
    annotated_df = _with_prefix_sum(
        stage(counts_df, "pieces"), "_quotes", "_quotes_before"
    )
    annotated_df = _with_prefix_sum(
        annotated_df, f"{opening_braces} - {closing_braces}", "_depth"
    )
    annotated_df = _with_prefix_sum(
        annotated_df,
        f"IF(_depth + {opening_braces} <= 1, {closing_braces}, 0)",
        "_record",
    )

    by_record = annotated_df.groupBy("_path", "_file_bytes", "_record")
    oversized = (
        by_record.agg(expr("sum(octet_length(value) + 1) AS bytes"))
        .filter(f"bytes > {MAX_RECORD_BYTES}")
        .first()
    )
    if oversized:
        raise DataQualityError(
            f"a record of {oversized['_path']} does not end within {MAX_RECORD_BYTES} bytes"
        )
    return by_record.agg(
        F.max("_split").alias("_split"),
        expr(
            "array_join(sort_array(collect_list(struct(_split, _row, value))).value, '}') AS value"
        ),
    ).withColumnRenamed("_record", "_row")


def _with_prefix_sum(fragments_df: DataFrame, value_expr: str, name: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` per file. The file-level window sees only one row per split."""
    file_window, split_window = (
        Window.partitionBy(*POSITION_COLUMNS[:depth])
        .orderBy(POSITION_COLUMNS[depth])
        .rowsBetween(Window.unboundedPreceding, -1)
        for depth in (1, 2)
    )
    splits_df = fragments_df.groupBy("_path", "_split").agg(
        expr(f"sum({value_expr}) AS amount")
    )
    offsets_df = stage(
        splits_df.select(
            "_path", "_split", F.sum("amount").over(file_window).alias(name)
        ),
        "splits",
    )
    prefix_sum = zeroifnull(col(name)) + zeroifnull(
        expr(f"sum({value_expr})").over(split_window)
    )
    return lookup(
        fragments_df, offsets_df, ["_path", "_split"], stored=True
    ).withColumn(name, prefix_sum)

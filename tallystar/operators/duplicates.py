"""Duplicate row analysis. :func:`deduplicate_with_counts` does the only large shuffle; the rest use its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tallystar.functions.numbers import percent, total
from tallystar.operators.grouping import variants
from tallystar.operators.ranking import top_k


def deduplicate_with_counts(df: DataFrame, order_column: str) -> DataFrame:
    """Deduplicate on all columns except ``order_column``, keeping each group's first row and its size as ``copies``."""
    dedup_columns = [column for column in df.columns if column != order_column]
    return variants(df, dedup_columns, order_column).select(*df.columns, "copies")


def duplicate_summary(
    groups: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count total, distinct and surplus duplicate rows, overall or by ``group_columns``."""
    counts = groups.groupBy(*group_columns).agg(
        total("copies").alias("total_rows"),
        count("*").alias("distinct_rows"),
        total("copies - 1").alias("surplus_rows"),
    )
    return counts.withColumn("surplus_pct", percent("surplus_rows", "total_rows"))


def most_repeated(groups: DataFrame, order_column: str, k: int) -> DataFrame:
    """Return the ``k`` largest duplicate groups, breaking ties by ascending ``order_column``."""
    return top_k(groups, [desc("copies"), order_column], k, "repeat_rank")


def repeat_histogram(groups: DataFrame) -> DataFrame:
    """Count groups and rows for each duplicate group size, in ascending order of size."""
    histogram = groups.groupBy("copies").agg(
        count("*").alias("distinct_rows"), F.sum("copies").alias("order_lines")
    )
    return histogram.orderBy("copies")


def dedup_impact(
    groups: DataFrame, group_columns: Sequence[str], amount_expr: str
) -> DataFrame:
    """Return the row count and the sum of ``amount_expr`` before and after deduplication."""
    return groups.groupBy(*group_columns).agg(
        total("copies").alias("lines_kept"),
        total(f"{amount_expr} * copies").alias("sales_kept"),
        count("*").alias("lines_deduplicated"),
        total(amount_expr).alias("sales_deduplicated"),
    )

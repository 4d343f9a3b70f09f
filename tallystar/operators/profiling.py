"""Data profiling for columns and for the entities in a denormalized table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallystar.functions.numbers import percent, rounded_ratio, sum_columns, total
from tallystar.functions.rows import explode_rows
from tallystar.functions.text import literal, quoted
from tallystar.operators.frames import create_labels_df, union_all
from tallystar.operators.numbering import with_running_totals


def null_profile(df: DataFrame) -> DataFrame:
    """Return the row count, null count and null percentage for each column."""
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        *(
            f"count({quoted(column)}) AS filled_{index}"
            for index, column in enumerate(df.columns)
        ),
    )
    column_stats = explode_rows(
        {
            "column_name": literal(column),
            "row_count": "row_count",
            "null_count": f"row_count - filled_{index}",
        }
        for index, column in enumerate(df.columns)
    )
    return counts_df.select(column_stats).withColumn(
        "null_pct", percent("null_count", "row_count")
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return each column's distinct non-null values as strings, with their row ``count``."""
    strings_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in df.columns)
    )
    unpivoted_df = strings_df.unpivot([], None, "column_name", "column_value")
    return (
        unpivoted_df.groupBy("column_name", "column_value")
        .count()
        .filter("column_value IS NOT NULL")
    )


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact number of distinct non-null values."""
    values_df = union_all(
        [value_counts(df), create_labels_df(df.sparkSession, "column_name", df.columns)]
    )
    type_entries = ", ".join(
        f"{literal(name)}, {literal(data_type)}" for name, data_type in df.dtypes
    )
    return values_df.groupBy("column_name").agg(
        expr(f"map({type_entries})[column_name] AS data_type"),
        count("column_value").alias("distinct_values"),
    )


def column_domains(df: DataFrame) -> DataFrame:
    """Return :func:`value_counts` with each column's values ranked in code-point order."""
    indicators = {
        f"place_{index}": f"int(column_name = {literal(column)})"
        for index, column in enumerate(df.columns)
    }
    ranked_df = with_running_totals(
        value_counts(df), ["column_name", "column_value"], indicators
    )
    rank_expr = " + ".join(
        f"{rank_col} * {indicator}" for rank_col, indicator in indicators.items()
    )
    return ranked_df.selectExpr(
        "column_name", "column_value", f"{rank_expr} AS sort_order", "count"
    )


def column_equality(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """For each pair of columns, count the rows where both have the same non-null value."""
    pairs = list(pairs)
    counts_df = df.selectExpr(
        "count(*) AS total_rows",
        *(
            f"count(IF({quoted(a)} = {quoted(b)}, 1, NULL)) AS equal_{index}"
            for index, (a, b) in enumerate(pairs)
        ),
    )
    pair_stats = explode_rows(
        {"column_a": literal(a), "column_b": literal(b), "equal_rows": f"equal_{index}"}
        for index, (a, b) in enumerate(pairs)
    )
    return counts_df.select(pair_stats, "total_rows").withColumns(
        {
            "equal_pct": percent("equal_rows", "total_rows", places=2),
            "identical": expr("equal_rows = total_rows"),
        }
    )


def profile_null_patterns(
    df: DataFrame, entity_col: str, columns: Sequence[str]
) -> DataFrame:
    """For each column, count the entities for which it is always, never or only sometimes populated.

    ``recoverable_rows`` counts the nulls that could be filled from another row of the same entity.
    """
    per_entity_df = (
        df.dropna(subset=[entity_col])
        .groupBy(entity_col)
        .agg(
            count("*").alias("_rows"),
            *(count(column).alias(column) for column in columns),
        )
    )
    patterns = explode_rows(
        {
            "column_name": literal(column),
            "entities": "count(*)",
            "always_filled": f"count_if({non_null_count} = _rows)",
            "never_filled": f"count_if({non_null_count} = 0)",
            "mixed": f"count_if({non_null_count} > 0 AND {non_null_count} < _rows)",
            "recoverable_rows": f"coalesce(sum(IF({non_null_count} > 0, _rows - {non_null_count}, 0)), 0)",
        }
        for column, non_null_count in zip(columns, map(quoted, columns))
    )
    return per_entity_df.select(patterns)


def summarize_segments(
    df: DataFrame, segment_col: str, entity_col: str, amount_col: str
) -> DataFrame:
    """Return the entity count, record count and revenue per segment, with percentages of the total.

    Intended for a small number of segments. An entity with rows in two segments is counted in both,
    and twice in the percentage denominator.
    """
    per_entity_df = df.groupBy(segment_col, entity_col).agg(
        count("*").alias("records"), F.sum(amount_col).alias("revenue")
    )
    per_segment_df = per_entity_df.groupBy(segment_col).agg(
        count(entity_col).alias("entities"),
        *sum_columns("records"),
        total("revenue").alias("revenue"),
    )
    metrics = ("entities", "records", "revenue")
    totals_df = per_segment_df.selectExpr(
        "*", *(f"sum({metric}) OVER () AS all_{metric}" for metric in metrics)
    )
    return totals_df.select(
        segment_col,
        *metrics,
        *(
            percent(metric, f"all_{metric}").alias(f"{metric}_pct")
            for metric in metrics
        ),
        rounded_ratio("revenue", "entities", places=0).alias("revenue_per_entity"),
    )


def compute_key_ranges(
    entities_df: DataFrame, segment_cols: Sequence[str], key: str
) -> DataFrame:
    """Return the entity count and minimum and maximum key per segment. Expects one row per entity."""
    return entities_df.groupBy(*segment_cols).agg(
        count("*").alias("entities"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def date_coverage(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's date range and the days with and without sales in those calendar years."""
    dates_df = df.select(column).distinct()
    date_range_df = dates_df.agg(
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
        count(column).alias("days_with_sales"),
    )
    calendar_days_expr = (
        "datediff(make_date(year(last_date), 12, 31), trunc(first_date, 'year')) + 1"
    )
    return date_range_df.selectExpr(
        "*", f"bigint(coalesce({calendar_days_expr}, 0)) AS calendar_days"
    ).selectExpr("*", "calendar_days - days_with_sales AS days_without_sales")

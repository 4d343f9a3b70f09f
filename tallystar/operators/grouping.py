"""Aggregations that partially aggregate before the shuffle, so a skewed key never overloads one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct

from tallystar.workspace import stage


def get_first_rows(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return ``columns`` and ``order_by`` from the row with the lowest ``order_by`` per key, including nulls.

    Strings in an aggregation buffer force a sort-based aggregation, so for order lines pass their
    much smaller :func:`variants` instead.
    """
    return (
        df.groupBy(*key)
        .agg(min_by(struct(*columns, order_by), order_by).alias("_first"))
        .select(*key, "_first.*")
    )


def variants(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its minimum ``order_by`` and row count (``copies``)."""
    return df.groupBy(*columns).agg(
        F.min(order_by).alias(order_by), count("*").alias("copies")
    )


def get_first_values(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first non-null value of each column, and the ``row_count``, per non-null key."""
    first_value_exprs = [
        expr(
            f"min_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )
        for column in columns
    ]
    variants_df = variants(df.dropna(subset=[key]), [key, *columns], order_by)
    return variants_df.groupBy(key).agg(
        *first_value_exprs, F.sum("copies").alias("row_count")
    )


def group_by_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
) -> tuple[DataFrame, dict[str, int]]:
    """Aggregate by named grouping sets in one pass; return the result and each set's grouping ID (``_set``)."""
    columns = list(
        dict.fromkeys(column for group in grouping_sets.values() for column in group)
    )
    set_ids = {
        name: int("".join("0" if column in group else "1" for column in columns), 2)
        for name, group in grouping_sets.items()
    }
    distinct_sets = {
        set_ids[name]: list(group) for name, group in grouping_sets.items()
    }
    grouped = df.groupingSets(list(distinct_sets.values()), *columns)
    return grouped.agg(*aggregates, expr("grouping_id() AS _set")), set_ids


def summarise_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
) -> dict[str, DataFrame]:
    """Stage the result of :func:`group_by_sets` and return one DataFrame per grouping set."""
    grouped_df, set_ids = group_by_sets(df, grouping_sets, aggregates)
    summary_df = stage(grouped_df, "summary")
    measures = summary_df.columns[-len(aggregates) - 1 : -1]
    return {
        name: summary_df.filter(f"_set = {set_ids[name]}").select(*group, *measures)
        for name, group in grouping_sets.items()
    }

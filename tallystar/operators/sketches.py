"""Approximate statistics from fixed-size sketches, which need one pass and minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallystar.functions.rows import explode_rows
from tallystar.functions.text import literal, quoted
from tallystar.operators.joins import lookup
from tallystar.workspace import checkpoint

# Distinct-count sketches keep 2**14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14

# A percentile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 10_000

# Below this limit, a double can distinguish all values with four decimal places.
_MAX_EXACT_DOUBLE = 10**11


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column.

    A theta sketch keeps the smallest hashes it has seen, so its estimate depends only on the set of
    values. Values are hashed first because the sketch would skip empty strings. A one-row generator
    keeps the hashing in generated code, outside the interpreted aggregate.
    """
    quoted_names = [quoted(column) for column in df.columns]
    hashes_df = df.select(
        explode_rows(
            [
                {
                    name: f"IF({name} IS NULL, NULL, xxhash64({name}))"
                    for name in quoted_names
                }
            ]
        )
    )
    estimates = explode_rows(
        {
            "column_name": literal(column),
            "non_null_rows": f"count({name})",
            "approx_distinct": f"theta_sketch_estimate(theta_sketch_agg({name}, {SKETCH_BITS}))",
        }
        for column, name in zip(df.columns, quoted_names)
    )
    return hashes_df.select(estimates)


def approx_percentiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate value and the group's ``row_count`` for each group and ``percentile``.

    Each returned value occurs in its group. The sketch stores doubles, so if a value is too large
    to round-trip exactly, a second pass recovers the original decimal.
    """
    data_type = dict(df.dtypes)[column]
    percentiles_sql = ", ".join(map(str, percentiles))
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    aggregated_df = df.groupBy(group_col).agg(
        count(column).alias("row_count"),
        expr(
            f"percentile_approx(double({column}), array({fractions_sql}), {_RANK_ACCURACY}) AS found"
        ),
    )
    estimates_df = checkpoint(
        aggregated_df.selectExpr(
            group_col,
            "row_count",
            f"explode(map_from_arrays(array({percentiles_sql}), found)) AS (percentile, estimate)",
        )
    )
    keys = [group_col, "percentile", "row_count"]
    if estimates_df.filter(f"abs(estimate) >= {_MAX_EXACT_DOUBLE}").isEmpty():
        return estimates_df.selectExpr(
            *keys, f"CAST(estimate AS {data_type}) AS {column}"
        )
    values_df = (
        df.select(group_col, column)
        .distinct()
        .selectExpr("*", f"double({column}) AS estimate")
    )
    matched_df = lookup(values_df, estimates_df, [group_col, "estimate"], "inner")
    return matched_df.groupBy(*keys).agg(F.min(column).alias(column))

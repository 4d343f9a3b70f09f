"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, try_divide, xxhash64

from tallystar.functions.numbers import sum_columns, total
from tallystar.operators.frames import union_all
from tallystar.operators.sizing import fits_broadcast
from tallystar.workspace import stage

# Each salt bucket of a skewed key holds at most a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has few rows per key.

    The lookup table is broadcast if it is small enough. If its estimate is too large, it is staged
    to get its actual size. Otherwise both sides are shuffled and skewed keys are salted, unless
    ``df`` is too small for skew to matter.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``key_counts`` has the ``on``
    columns and a row ``count``; pass it when recounting ``df`` would be expensive. It only affects
    salting and never changes the result. ``stored`` indicates that ``lookup_df`` is read directly
    from files, so its size is already known.
    """
    on = list(on)
    if not fits_broadcast(lookup_df):
        if fits_broadcast(df):
            return df.join(lookup_df, on, how)
        lookup_df = lookup_df if stored else stage(lookup_df, "lookup")
        if not fits_broadcast(lookup_df):
            counts_df = (
                df.selectExpr(*on, "1 AS count") if key_counts is None else key_counts
            )
            return _salted_join(df, lookup_df, on, how, counts_df)
    return df.join(broadcast(lookup_df), on, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, key_counts: DataFrame
) -> DataFrame:
    """Join by splitting skewed keys into salt buckets and replicating their lookup rows to each bucket.

    The salt is a hash of all of a row's columns, so it is deterministic across task retries.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(column).try_cast(dtypes[column]) for column in on))
    skewed_keys_df = broadcast(_find_skewed_keys(key_counts, key_hash))

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(skewed_keys_df, key_hash == col("_key"), "left").fillna(
            {"_slices": 1}
        )

    left_df = with_bucket_count(df).select(
        *df.columns, pmod(xxhash64(*df.columns), "_slices").alias("_slice")
    )
    right_df = with_bucket_count(lookup_df).select(
        *lookup_df.columns, F.expr("explode(sequence(0, _slices - 1)) AS _slice")
    )
    return left_df.join(right_df, [*on, "_slice"], how).drop("_slice")


def _find_skewed_keys(key_counts: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and bucket count of each key that needs more than one salt bucket.

    The whole table fills ``total_buckets`` buckets, so there are fewer skewed keys than that.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_buckets = num_partitions * _SALT_BUCKETS_PER_PARTITION
    per_key_df = key_counts.groupBy(key_hash.alias("_key")).agg(
        F.sum("count").alias("count")
    )
    total_rows = key_counts.agg(F.sum("count")).scalar()
    bucket_count = ceil(try_divide("count", total_rows) * total_buckets)
    return stage(
        per_key_df.select("_key", bucket_count.alias("_slices")).filter("_slices > 1"),
        "heavy-keys",
    )


def flag_orphans(
    df: DataFrame,
    parent_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows whose key is missing from ``parent_df``."""
    parent_keys_df = parent_df.select(*on).distinct().withColumn(flag_col, lit(False))
    return lookup(df, parent_keys_df, on, key_counts=key_counts).fillna(
        {flag_col: True}
    )


def measure_join_impact(
    totals: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Report how a left join to ``lookup_df`` would affect a fact table, without running the join.

    ``totals`` is the fact table aggregated by ``on``, with its row count in ``count_col``. The
    one-row result has the row counts before and after the join, the numbers of duplicated and
    unmatched rows, and each measure before and after.
    """
    matches_df = lookup_df.dropna(subset=list(on)).selectExpr(*on, "1 AS matches")
    per_key_df = merge_aggregates(
        [totals.select(*on, count_col, *measures), matches_df], on
    )
    metrics = {
        "rows_before": count_col,
        "rows_after": f"{count_col} * coalesce(matches, 1)",
        "multiplied_lines": f"IF(matches > 1, {count_col}, 0)",
        "unmatched_lines": f"IF(matches IS NULL, {count_col}, 0)",
    }
    for measure in measures:
        metrics[f"{measure}_before"] = measure
        metrics[f"{measure}_after"] = f"{measure} * coalesce(matches, 1)"
    return per_key_df.agg(
        *(total(expr).alias(name) for name, expr in metrics.items())
    ).selectExpr("*", "multiplied_lines = 0 AND unmatched_lines = 0 AS passed")


def merge_aggregates(aggregates: Iterable[DataFrame], on: Sequence[str]) -> DataFrame:
    """Combine additive aggregates by key, like a null-safe full outer join.

    A union followed by a sum takes one shuffle and avoids join fan-out.
    """
    unioned_df = union_all(aggregates)
    measures = [column for column in unioned_df.columns if column not in on]
    return unioned_df.groupBy(*on).agg(*sum_columns(*measures))

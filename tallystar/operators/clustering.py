"""Deterministic k-means clustering with k = 2."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from tallystar.functions.numbers import sum_columns

_BINS = 2048
_CONVERGENCE_TOLERANCE = 0.001


def two_means(
    df: DataFrame, features: Sequence[str], order_feature: str, output_column: str
) -> DataFrame:
    """Add a k-means cluster label, 0 or 1. Cluster 1 has the higher mean of ``order_feature``.

    MLlib's random initialization can converge to a poor local optimum on imbalanced data. This starts
    from the best single-feature split, which each iteration can only improve, so it always converges.
    It scans ``df`` once per iteration and collects only a histogram and two centroids to the driver.
    """
    assignment = _find_best_split(df, features)
    if assignment is None:
        return df.withColumn(output_column, lit(0))
    centroids, _ = _compute_centroids(df, features, assignment, assignment)
    while True:
        next_assignment = _build_assignment_condition(features, centroids)
        next_centroids, reassigned_fraction = _compute_centroids(
            df, features, next_assignment, assignment
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE or len(next_centroids) < 2:
            break
        assignment = next_assignment
        centroids = next_centroids
    feature_index = list(features).index(order_feature)
    second_is_higher = bool(centroids[1, feature_index] >= centroids[0, feature_index])
    return df.withColumn(
        output_column, expr(f"int(({assignment}) = {second_is_higher})")
    )


def _find_best_split(df: DataFrame, features: Sequence[str]) -> str | None:
    """Return the single-feature threshold predicate that minimizes squared error, or None if all rows are equal."""
    feature_ranges = df.selectExpr(
        *(f"array(min({feature}), max({feature}))" for feature in features)
    ).first()
    bin_exprs = [
        f"int(({feature} - {low!r}D) / {high - low!r}D * {_BINS})"
        for feature, (low, high) in zip(features, feature_ranges)
        if low != high
    ]
    if not bin_exprs:
        return None
    binned = df.selectExpr(
        *features, f"posexplode(array({', '.join(bin_exprs)})) AS (axis, bin)"
    )
    histogram = np.array(
        sorted(
            binned.groupBy("axis", "bin")
            .agg(count("*"), *sum_columns(*features))
            .collect()
        )
    )

    def compute_explained_sum_of_squares(cluster_totals: np.ndarray) -> np.ndarray:
        return (cluster_totals[:, 1:] ** 2).sum(axis=1) / cluster_totals[:, 0]

    candidate_splits = []
    for axis, bin_expr in enumerate(bin_exprs):
        feature_bins = histogram[histogram[:, 0] == axis]
        cumulative = feature_bins[:, 2:].cumsum(axis=0)
        gain = compute_explained_sum_of_squares(
            cumulative[:-1]
        ) + compute_explained_sum_of_squares(cumulative[-1] - cumulative[:-1])
        candidate_splits.append(
            (gain.max(), f"{bin_expr} > {int(feature_bins[gain.argmax(), 1])}")
        )
    return max(candidate_splits)[1]


def _compute_centroids(
    df: DataFrame, features: Sequence[str], assignment: str, previous_assignment: str
) -> tuple[np.ndarray, float]:
    """Return the cluster centroids under the ``assignment`` SQL predicate, and the fraction of rows reassigned."""
    cluster_stats = df.groupBy(expr(f"int({assignment})")).agg(
        count("*"),
        expr(f"count_if(({assignment}) != ({previous_assignment}))"),
        *map(avg, features),
    )
    stats_array = np.array(sorted(cluster_stats.collect()))
    return stats_array[:, 3:], stats_array[:, 2].sum() / stats_array[:, 1].sum()


def _build_assignment_condition(features: Sequence[str], centroids: np.ndarray) -> str:
    first_distance, second_distance = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"{second_distance} < {first_distance}"

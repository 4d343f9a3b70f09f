"""Compute named aggregate metrics and reconcile them between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.functions.numbers import TOTAL_AMOUNT_TYPE
from tallystar.functions.rows import explode_rows
from tallystar.functions.text import literal
from tallystar.operators.joins import merge_aggregates


def compute_metrics(df: DataFrame, value_column: str, **aggregates: str) -> DataFrame:
    """Return one row per SQL aggregate, with its keyword in ``name`` and its result (0 if null) in ``value_column``."""
    return df.select(
        explode_rows(
            {
                "name": literal(name),
                value_column: f"CAST(coalesce({aggregate}, 0) AS {TOTAL_AMOUNT_TYPE})",
            }
            for name, aggregate in aggregates.items()
        )
    )


def compare_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Sum ``expected`` and ``actual`` values from :func:`compute_metrics` by name. A check passes if they are equal."""
    merged_metrics = merge_aggregates(metric_dfs, ["name"])
    return merged_metrics.selectExpr(
        "name AS check_name", "expected", "actual", "expected <=> actual AS passed"
    )

"""Top-k rankings and totals for percent-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallystar.operators.joins import lookup


def top_k(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or ``per`` group, ranked from 1 in ``rank_col``.

    In both cases each task keeps only its local top rows before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def with_total(
    df: DataFrame, column: str, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``column``, overall or ``per`` group, to every row. Null keys form their own group.

    A window would move each group into a single task, so this aggregates and joins back instead.
    It reads ``df`` twice, so stage the input if it is expensive to compute.
    """
    if not per:
        return df.withColumn(output_col, df.agg(F.sum(column)).scalar())
    keyed_df = df.withColumn("_group", struct(*per))
    totals_df = keyed_df.groupBy("_group").agg(F.sum(column).alias(output_col))
    return lookup(keyed_df, totals_df, ["_group"]).drop("_group")

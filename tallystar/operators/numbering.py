"""Gap-free row numbers and running totals over a whole table, without a single-partition sort."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id

from tallystar.operators.joins import lookup
from tallystar.operators.sizing import estimate_size_bytes
from tallystar.workspace import checkpoint

# Bounds on the rows per task when assigning row numbers.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 4_000_000


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], totals: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive running total for each column name and SQL expression in ``totals``.

    ``order_by`` must uniquely identify each row. The data is range-partitioned, then checkpointed
    because Spark samples the range bounds. Each partition computes its own running total, offset by
    the sum of the preceding partitions. Only those sums, one row per shuffle partition, are collected.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums_df = partitioned_df.groupBy("_range").agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in totals.items()
        )
    )
    partition_sums = {row["_range"]: row for row in partition_sums_df.collect()}
    last_partition = max(partition_sums, default=0)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = {}
    for name, data_type in partition_sums_df.dtypes[1:]:
        subtotals = (
            partition_sums[index][name] if index in partition_sums else 0
            for index in range(last_partition)
        )
        offsets = ",".join(map(str, accumulate(subtotals, initial=0)))
        offset = F.expr(f"CAST(split('{offsets}', ',') AS array<{data_type}>)[_range]")
        columns[name] = offset + F.expr(f"sum(coalesce({totals[name]}, 0))").over(
            running_window
        )
    return partitioned_df.withColumns(columns).drop("_range")


def with_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Prepend a gap-free surrogate key column, starting at ``after + 1`` and ordered by ``order_by``."""
    numbered_df = with_running_totals(df, order_by, {key_col: "1"})
    return numbered_df.select((col(key_col) + after).alias(key_col), *df.columns)


def with_blocks(df: DataFrame, position_col: str) -> DataFrame:
    """Add a ``block`` column that buckets rows into ranges of consecutive positions.

    Positions are unique, so a block's width bounds its row count. The width scales with table size,
    from about four thousand to four million, to keep the number of blocks small.
    """
    block_bits = min(max(estimate_size_bytes(df).bit_length() - 20, 12), 22)
    return df.withColumn("block", shiftright(position_col, block_bits))


class PositionIndexer:
    """Assign gap-free row numbers from ``after + 1`` to a fact-sized table with a unique integer position.

    ``block_counts`` holds the table's row ``count`` per ``block``. Each block's offset is precomputed
    from it, so the table itself is neither sampled nor materialized.
    """

    def __init__(self, block_counts: DataFrame, after: int = 0) -> None:
        row_count = block_counts.agg(F.sum("count")).first()[0] or 1
        cores = block_counts.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            min(cores, row_count // _MIN_ROWS_PER_TASK),
            math.ceil(row_count / _MAX_ROWS_PER_TASK),
        )
        self._block_counts = block_counts
        self._starts = with_running_totals(
            block_counts, ["block"], {"_end": "count"}
        ).selectExpr(
            "block",
            f"_end - count + {after} AS _start",
            f"int((_end - count) DIV {math.ceil(row_count / self._tasks)}) AS _task",
        )

    def assign(self, df: DataFrame, position_col: str, output_col: str) -> DataFrame:
        """Number the rows from :func:`with_blocks`, using one shuffle into balanced, contiguous partitions."""
        joined_df = lookup(df, self._starts, ["block"], key_counts=self._block_counts)
        row_number = F.row_number().over(
            Window.partitionBy("block", "_task").orderBy(position_col)
        )
        numbered_df = joined_df.repartitionById(self._tasks, "_task").withColumn(
            output_col, col("_start") + row_number
        )
        return numbered_df.drop("_start", "_task", "block")

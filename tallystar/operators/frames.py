"""Helpers to create, union and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.text import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def unpivot_expressions(
    df: DataFrame,
    id_columns: Sequence[str],
    expressions: Mapping[int, str],
    index_column: str,
    value_column: str,
) -> DataFrame:
    """Return one row per input row and SQL expression, with its index in ``index_column`` and result in ``value_column``.

    Unpivoting avoids building an array per row, so on large tables it is much cheaper than a generator.
    """
    wide_df = df.selectExpr(
        *id_columns,
        *(f"{expression} AS `{index}`" for index, expression in expressions.items()),
    )
    return wide_df.unpivot(
        list(id_columns), None, index_column, value_column
    ).withColumn(index_column, expr(f"int({index_column})"))


def create_labels_df(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of ``labels``, so reports can include labels that have no data."""
    labels_sql = ", ".join(map(literal, labels))
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({labels_sql})) AS {column}"
    )


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)

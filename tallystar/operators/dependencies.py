"""Functional dependency checks: whether one column's value determines the values of others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from tallystar.functions.numbers import total
from tallystar.functions.rows import explode_rows
from tallystar.functions.text import literal, text_at
from tallystar.operators.frames import union_all
from tallystar.operators.grouping import group_by_sets
from tallystar.operators.pair_counts import count_most_frequent_values


def dependency_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """For each rule, return the non-null keys that map to more than one combination of dependent values.

    ``rules`` maps a name to a key and its dependent columns. A null in a dependent column counts as a
    distinct value. All rules are evaluated in one scan.
    """
    grouping_sets = {
        name: (key, *dependents) for name, (key, dependents) in rules.items()
    }
    grouped, set_ids = group_by_sets(df, grouping_sets, [count("*").alias("count")])
    rule_keys = explode_rows(
        {
            "rule_name": literal(name),
            "key_value": f"IF(_set = {set_ids[name]}, string({key}), NULL)",
        }
        for name, (key, _) in rules.items()
    )
    return (
        grouped.select(rule_keys, "count")
        .filter("key_value IS NOT NULL")
        .groupBy("rule_name", "key_value")
        .agg(count("*").alias("variants"), F.sum("count").alias("order_lines"))
        .filter("variants > 1")
    )


def dependency_strength(df: DataFrame, determinants: Sequence[str]) -> DataFrame:
    """For each determinant and each other column, count the fewest rows to remove for the dependency to hold."""
    determinant_indices = lit([df.columns.index(column) for column in determinants])
    column_pairs = (
        df.sparkSession.range(len(df.columns), numPartitions=1)
        .select(
            explode(determinant_indices).alias("determinant"),
            expr("int(id) AS dependent"),
        )
        .filter("determinant != dependent")
    )
    return (
        union_all([count_most_frequent_values(df, determinants), column_pairs])
        .groupBy("determinant", "dependent")
        .agg(
            total("compared").alias("compared_rows"),
            total("compared - commonest").alias("violating_rows"),
            expr("count_if(compared > commonest) AS violating_keys"),
        )
        .withColumns(
            {
                index_column: text_at(df.columns, index_column)
                for index_column in ("determinant", "dependent")
            }
        )
        .selectExpr("*", "violating_rows = 0 AS holds")
    )

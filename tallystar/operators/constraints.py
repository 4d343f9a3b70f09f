"""Table-level validation reports for NOT NULL, CHECK, UNIQUE and FOREIGN KEY constraints.

Keys are checked with aggregations rather than joins: duplicate values are combined before the shuffle,
nothing is broadcast, and any number of keys can be checked in one job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, shiftright

from tallystar.errors import DataQualityError
from tallystar.functions.numbers import total
from tallystar.functions.rows import explode_rows
from tallystar.functions.text import literal, quoted, text_at
from tallystar.operators.frames import unpivot_expressions, create_labels_df, union_all
from tallystar.operators.profiling import null_profile


class ForeignKey(NamedTuple):
    """A foreign key constraint: every value in the child column must exist in the parent column."""

    child: str
    column: str
    parent: str
    parent_column: str


def check_not_null(df: DataFrame) -> DataFrame:
    """Report the row count and null count of each column. A column passes if it has no nulls."""
    return null_profile(df).selectExpr(
        "* EXCEPT (null_pct)", "null_count = 0 AS passed"
    )


def check_predicates(
    df: DataFrame, rules: Mapping[str, str], order_column: str | None = None
) -> DataFrame:
    """Count checked rows (non-null result) and violations (false result) for each named SQL predicate.

    If ``order_column`` is set, ``first_violation`` holds its minimum value among the violating rows.
    """
    rule_results = explode_rows(
        {
            "rule_name": literal(name),
            "checked": f"count({rule})",
            "violations": f"count(IF(NOT ({rule}), 1, NULL))",
            **(
                {"first_violation": f"min(IF(NOT ({rule}), {order_column}, NULL))"}
                if order_column
                else {}
            ),
        }
        for name, rule in rules.items()
    )
    return df.select(rule_results).selectExpr("*", "violations = 0 AS passed")


def check_unique(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct values and duplicated values of each key.

    ``keys`` maps a name to a DataFrame of only the key columns. Rows with a null in the key are
    skipped, as in SQL.
    """
    key_values = union_all(
        df.dropna().selectExpr(
            f"{literal(name)} AS key_name", " AS ".join(_normalize_key(df, df.columns))
        )
        for name, df in keys.items()
    )
    value_counts = key_values.groupBy(*key_values.columns).count()
    return (
        union_all(
            [value_counts, create_labels_df(key_values.sparkSession, "key_name", keys)]
        )
        .groupBy("key_name")
        .agg(
            total("count").alias("row_count"),
            count("count").alias("distinct_keys"),
            expr("count_if(count > 1) AS repeated_keys"),
        )
        .selectExpr("*", "repeated_keys = 0 AS passed")
    )


def check_dense_key(df: DataFrame, key_column: str) -> DataFrame:
    """Return one row with the non-null count and exact distinct count of an integer key.

    Keys are packed into 64-bit bitmaps, so a fact table with consecutive keys shuffles 1/64 of its rows.
    """
    bitmaps = (
        df.dropna(subset=[key_column])
        .groupBy(shiftright(key_column, 6))
        .agg(
            count("*").alias("count"),
            expr(f"bit_or(shiftleft(1L, int({key_column} & 63))) AS seen"),
        )
    )
    return bitmaps.agg(
        total("count").alias("row_count"),
        total("bit_count(seen)").alias("distinct_keys"),
    )


def check_foreign_keys(
    foreign_keys: Sequence[ForeignKey],
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Count orphaned child rows and distinct ``missing_keys`` for each foreign key.

    Null foreign keys are not violations. All of a table's integer and date keys are read in one scan.
    """
    key_exprs_by_scan = defaultdict(dict)
    for index, fk in enumerate(foreign_keys):
        for is_parent, table, column in (
            (False, fk.child, fk.column),
            (True, fk.parent, fk.parent_column),
        ):
            key_expr, key_type = _normalize_key(
                (parents if is_parent else children)[table], [column]
            )
            key_exprs_by_scan[is_parent, table, key_type][index] = key_expr
    key_values = union_all(
        unpivot_expressions(
            (parents if is_parent else children)[table], [], key_exprs, "link", key_type
        ).selectExpr(
            "*",
            f"{is_parent} AS is_parent",
            f"{is_parent} OR {key_type} IS NULL AS is_met",
        )
        for (is_parent, table, key_type), key_exprs in key_exprs_by_scan.items()
    )
    value_stats = key_values.groupBy(
        "link", *sorted({key_type for _, _, key_type in key_exprs_by_scan})
    ).agg(
        expr("count_if(NOT is_parent) AS children"), expr("NOT max(is_met) AS missing")
    )
    foreign_key_ids = key_values.sparkSession.range(
        len(foreign_keys), numPartitions=1
    ).selectExpr("int(id) AS link")
    return (
        union_all([value_stats, foreign_key_ids])
        .groupBy("link")
        .agg(
            text_at((fk.child for fk in foreign_keys), "link").alias("child_table"),
            text_at((fk.parent for fk in foreign_keys), "link").alias("parent_table"),
            total("children").alias("child_rows"),
            total("IF(missing, children, 0)").alias("violations"),
            count_if("missing").alias("missing_keys"),
        )
        .selectExpr("* EXCEPT (link)", "violations = 0 AS passed")
    )


def require_passed(report: DataFrame, description: str) -> None:
    """Raise :class:`DataQualityError` unless ``passed`` is true in every row of ``report`` (one row per check)."""
    failures = [
        row.asDict()
        for row in report.filter("passed IS NOT TRUE").drop("passed").collect()
    ]
    if failures:
        raise DataQualityError(f"{description} failed: {failures}")


def _normalize_key(df: DataFrame, key_columns: Sequence[str]) -> tuple[str, str]:
    """Return a key's SQL expression and normalized type (``number`` or ``text``) so different keys can be unioned."""
    columns_sql = ", ".join(map(quoted, key_columns))
    data_type = dict(df.dtypes)[key_columns[0]]
    if len(key_columns) > 1:
        return f"to_json(struct({columns_sql}))", "text"
    if data_type in ("int", "bigint"):
        return f"bigint({columns_sql})", "number"
    if data_type == "date":
        return f"bigint(unix_date({columns_sql}))", "number"
    return f"string({columns_sql})", "text"

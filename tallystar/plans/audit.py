"""Star schema audits: constraint validation and final reconciliation against the source."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tallystar.concurrency import run_concurrently
from tallystar.functions.rows import explode_rows
from tallystar.operators import constraints
from tallystar.operators.figures import compare_metrics, compute_metrics
from tallystar.operators.frames import union_with_label, union_all
from tallystar.plans.model import GEOGRAPHY_COLUMNS, TABLES, Star
from tallystar.workspace import checkpoint

_FOREIGN_KEYS = [
    constraints.ForeignKey(table.name, *key)
    for table in TABLES.values()
    for key in table.foreign_keys
]

# Totals that a load must preserve.
LINE_METRICS = {
    "rows": "count(*)",
    "units": "sum(quantity)",
    "sales": "sum(sales_amount)",
}


def build_foreign_key_report(star: Star, parents: Star | None = None) -> DataFrame:
    """Return one row for each of the ten foreign keys, with its count of orphaned child rows.

    To check only the rows of a merge, pass them as ``star`` and the full tables as ``parents``.
    """
    return constraints.check_foreign_keys(_FOREIGN_KEYS, star, parents or star)


def summarize_sales_checks(fact_df: DataFrame) -> DataFrame:
    """Aggregate the sales fact's :data:`LINE_METRICS` by ``year`` and by the result of each value rule.

    The constraint checks, closing checks and reconciliations share this small summary, so one scan is enough.
    """
    rule_results = (
        F.expr(rule).alias(name)
        for name, rule in _get_value_rules("fact_sales").items()
    )
    aggregates = (F.expr(expr).alias(name) for name, expr in LINE_METRICS.items())
    return checkpoint(
        fact_df.groupBy(year("order_date").alias("year"), *rule_results).agg(
            *aggregates
        )
    )


def build_constraint_report(star: Star, survey: DataFrame | None = None) -> DataFrame:
    """Report the rows ``checked`` and ``violations`` for every not-null, value, unique and foreign key constraint."""

    def run_check(check: Callable[[Star], DataFrame]) -> DataFrame:
        return checkpoint(
            check(star).select("table_name", "rule_name", "checked", "violations")
        )

    check_values = partial(
        _count_value_violations,
        survey=survey or summarize_sales_checks(star["fact_sales"]),
    )
    checks = (
        check_values,
        _count_key_violations,
        _count_sales_key_violations,
        _count_foreign_key_violations,
    )
    reports = run_concurrently(
        star["fact_sales"].sparkSession, [partial(run_check, check) for check in checks]
    )
    return union_all(reports).coalesce(1).selectExpr("*", "violations = 0 AS passed")


def enforce_constraints(
    report_df: DataFrame, location: str, unique_codes: bool = False
) -> None:
    """Raise if a report from :func:`build_constraint_report` contains a violation.

    The source is known to reuse some customer codes across keys, so their uniqueness is enforced
    only when ``unique_codes`` is set.
    """
    enforced_df = (
        report_df
        if unique_codes
        else report_df.filter(
            "table_name != 'dim_customer' OR rule_name != 'unique_key'"
        )
    )
    constraints.require_passed(enforced_df, f"the constraints of {location}")


def _get_value_rules(table: str) -> dict[str, str]:
    return {
        f"{column}_required": f"{column} IS NOT NULL"
        for column in TABLES[table].required
    } | TABLES[table].rules


def _count_value_violations(star: Star, survey: DataFrame) -> DataFrame:
    other_tables = [name for name in TABLES if name != "fact_sales"]
    reports = {
        name: constraints.check_predicates(star[name], _get_value_rules(name))
        for name in other_tables
    }
    sales_rule_counts = explode_rows(
        {
            "rule_name": f"'{rule}'",
            "checked": f"coalesce(sum(IF({rule} IS NULL, 0, rows)), 0)",
            "violations": f"coalesce(sum(IF(NOT {rule}, rows, 0)), 0)",
        }
        for rule in _get_value_rules("fact_sales")
    )
    return union_with_label(
        reports | {"fact_sales": survey.select(sales_rule_counts)}, "table_name"
    )


def _count_key_violations(star: Star) -> DataFrame:
    key_dfs = {}
    for name, table in TABLES.items():
        if name != "fact_sales":
            key_dfs[f"{name}:primary_key"] = star[name].select(table.primary_key)
        if table.unique:
            key_dfs[f"{name}:unique_key"] = star[name].select(*table.unique)
    return _to_uniqueness_report(constraints.check_unique(key_dfs))


def _count_sales_key_violations(star: Star) -> DataFrame:
    counts_df = constraints.check_dense_key(star["fact_sales"], "sales_key")
    return _to_uniqueness_report(
        counts_df.selectExpr("'fact_sales:primary_key' AS key_name", "*")
    )


def _to_uniqueness_report(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "split_part(key_name, ':', 1) AS table_name",
        "split_part(key_name, ':', 2) AS rule_name",
        "row_count AS checked",
        "row_count - distinct_keys AS violations",
    )


def _count_foreign_key_violations(star: Star) -> DataFrame:
    return build_foreign_key_report(star).selectExpr(
        "child_table AS table_name",
        "concat('foreign_key_to_', parent_table) AS rule_name",
        "child_rows AS checked",
        "violations",
    )


def compute_control_totals(members: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the expected values for the nine closing checks from the source order line aggregates."""
    return union_all(
        [
            compute_metrics(
                members["years"],
                "expected",
                row_count="sum(order_lines)",
                revenue="bround(sum(sales), 2)",
                quantity="sum(units)",
                foreign_keys="0",
                calendar="0",
            ),
            compute_metrics(
                members["products"],
                "expected",
                product_keys="count(DISTINCT product_key)",
            ),
            compute_metrics(
                members["customers"],
                "expected",
                customer_keys="count(DISTINCT customer_key)",
                classified_customers="count(DISTINCT customer_key)",
            ),
            compute_metrics(
                members["places"],
                "expected",
                geography_keys=f"count(DISTINCT {', '.join(GEOGRAPHY_COLUMNS)})",
            ),
        ]
    )


def closing_checks(
    star: Star,
    expected_df: DataFrame,
    report_df: DataFrame,
    survey: DataFrame | None = None,
) -> DataFrame:
    """Run the nine closing checks, reconciling the stored ``star`` against :func:`compute_control_totals`.

    ``report_df`` is the output of :func:`build_constraint_report` for the same tables, which already
    has their distinct key counts and foreign key violations.
    """

    def build_valid_count_expr(table: str, rule: str) -> str:
        return f"sum(IF(table_name = '{table}' AND rule_name = '{rule}', checked - violations, 0))"

    return compare_metrics(
        expected_df,
        compute_metrics(
            survey or summarize_sales_checks(star["fact_sales"]),
            "actual",
            row_count="sum(rows)",
            revenue="bround(sum(sales), 2)",
            quantity="sum(units)",
        ),
        compute_metrics(
            report_df,
            "actual",
            foreign_keys="sum(IF(startswith(rule_name, 'foreign_key'), violations, 0))",
            calendar="sum(IF(rule_name = 'foreign_key_to_dim_date', violations, 0))",
            product_keys=build_valid_count_expr("dim_product", "primary_key"),
            customer_keys=build_valid_count_expr("dim_customer", "primary_key"),
            geography_keys=build_valid_count_expr("dim_geography", "unique_key"),
            classified_customers=build_valid_count_expr(
                "dim_customer", "customer_type_accepted"
            ),
        ),
    )

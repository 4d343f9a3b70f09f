"""Diff two published releases of the star schema.

Each load regenerates the geography, forecast and sales surrogate keys, so rows are matched on natural keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, struct, when

from tallystar.concurrency import run_concurrently
from tallystar.functions.dates import extract_year
from tallystar.functions.numbers import total
from tallystar.loading.full_load import load_star
from tallystar.operators.frames import union_with_label, union_all
from tallystar.operators.joins import merge_aggregates, lookup
from tallystar.plans.model import (
    FORECAST_GRAIN,
    GEOGRAPHY_COLUMNS,
    REPORT_YEAR,
    TABLES,
    Star,
)
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sources.releases import publish_tables
from tallystar.workspace import new_scratch_dir, scratch_scope

_GENERATED_KEYS = ("sales_key", "geography_key", "forecast_key")
_JOIN_KEYS = {name: (table.primary_key,) for name, table in TABLES.items()} | {
    "dim_geography": GEOGRAPHY_COLUMNS,
    "fact_forecast": FORECAST_GRAIN,
    "fact_sales": (
        "order_date",
        "product_key",
        "customer_key",
        *GEOGRAPHY_COLUMNS,
        "quantity",
        "net_price",
    ),
}
_CHANGE_TYPES = ("added", "removed", "changed")


def compare_stars(old: Star, new: Star, location: str) -> DataFrame:
    """Publish each table's diff at ``location`` and return per-table counts. Neither input is modified.

    Each diff row has the join keys, the ``added``, ``removed`` and ``changed`` counts, and ``old_row`` and
    ``new_row``. Duplicates are matched one-to-one: three old copies and five new copies count as two added.
    """
    spark = old["fact_sales"].sparkSession
    with scratch_scope(spark):
        diffs = publish_tables(
            spark, {name: _diff_table(old, new, name) for name in TABLES}, location
        )

    def count_changes(table_name: str) -> DataFrame:
        row_markers = old[table_name].selectExpr("1 AS old_rows"), new[
            table_name
        ].selectExpr("1 AS new_rows")
        combined = union_all([*row_markers, diffs[table_name].select(*_CHANGE_TYPES)])
        return combined.agg(
            *(total(column).alias(column) for column in combined.columns)
        )

    summary = union_with_label(
        {name: count_changes(name) for name in TABLES}, "table_name"
    )
    return summary.selectExpr("*", "old_rows - removed - changed AS unchanged")


def star_release_diff(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return per-table change counts between a load of sales before ``year`` and one from ``year - 1`` onwards."""
    location = location or new_scratch_dir(spark, "comparison")
    sales = sales_extract(spark, data_dir)
    forecast = forecast_extract(spark, data_dir)
    filters = {
        "old": extract_year("order_date") < year,
        "new": extract_year("order_date") >= year - 1,
    }
    loads = [
        partial(load_star, sales.filter(condition), forecast, f"{location}/{name}")
        for name, condition in filters.items()
    ]
    old, new = run_concurrently(spark, loads)
    return compare_stars(old.tables, new.tables, f"{location}/differences")


def _diff_table(old: Star, new: Star, table_name: str) -> DataFrame:
    join_keys = _JOIN_KEYS[table_name]
    versions = [
        _with_natural_keys(star, table_name).selectExpr(
            "*", f"{is_old:d} AS olds", f"{1 - is_old:d} AS news"
        )
        for star, is_old in ((old, True), (new, False))
    ]
    columns = versions[0].columns[:-2]
    unmatched_by_key = (
        merge_aggregates(versions, columns).filter("olds != news").groupBy(*join_keys)
    )
    deltas = unmatched_by_key.agg(
        expr("sum(greatest(olds - news, 0)) AS olds"),
        expr("sum(greatest(news - olds, 0)) AS news"),
        _min_row(expr("olds > news"), columns, join_keys).alias("old_row"),
        _min_row(expr("news > olds"), columns, join_keys).alias("new_row"),
    )
    return deltas.selectExpr(
        *join_keys,
        "greatest(news - olds, 0) AS added",
        "greatest(olds - news, 0) AS removed",
        "least(olds, news) AS changed",
        "old_row",
        "new_row",
    )


def _min_row(condition: Column, columns: Sequence[str], keys: Sequence[str]) -> Column:
    """Return the minimum row matching ``condition`` for each key, with nulls ordered first.

    A struct in the aggregation buffer makes Spark sort all rows twice. If there is only one non-key column, as in
    both fact tables, that column is aggregated on its own and the struct is built afterwards.
    """
    non_key_columns = [column for column in columns if column not in keys]
    if len(non_key_columns) != 1:
        return F.min(when(condition, struct(*columns)))
    value = col(non_key_columns[0])
    min_value = when(
        ~bool_or(condition & value.isNull()), F.min(when(condition, value))
    )
    return when(
        bool_or(condition),
        struct(*(name if name in keys else min_value.alias(name) for name in columns)),
    )


def _with_natural_keys(star: Star, table_name: str) -> DataFrame:
    """Drop a table's surrogate keys, first joining in the geography columns if it is the sales fact."""
    table = star[table_name]
    if table_name == "fact_sales":
        table = lookup(
            table,
            star["dim_geography"].select("geography_key", *GEOGRAPHY_COLUMNS),
            ["geography_key"],
            stored=True,
        )
    return table.drop(*_GENERATED_KEYS)

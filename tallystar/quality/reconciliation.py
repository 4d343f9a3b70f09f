"""Reconcile a load against the raw extract to verify that no data was lost or added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tallystar.functions.dates import extract_year
from tallystar.operators.cleaning import derive_amount
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.audit import LINE_METRICS
from tallystar.plans.lines import invalid_lines, valid_lines
from tallystar.plans.star import build_sales_fact
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import publish_tables
from tallystar.workspace import new_scratch_dir, scratch_scope


def reconcile(sales: DataFrame, fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Check per year that raw ``sales`` totals equal the stored ``fact`` plus the ``rejected`` rows."""
    return reconcile_totals(
        compute_raw_totals(sales),
        stored=_aggregate_by_year(fact, year("order_date")),
        rejected=compute_raw_totals(rejected),
    )


def compute_raw_totals(df: DataFrame) -> DataFrame:
    """Compute ``rows``, ``units`` and ``sales`` totals of raw rows, by the date string's year suffix."""
    return _aggregate_by_year(derive_amount(df), extract_year("order_date"))


def reconcile_totals(source: DataFrame, **targets: DataFrame) -> DataFrame:
    """Merge yearly totals, prefixed by dataset name, and flag whether the ``targets`` sum to the ``source``."""
    prefixed_totals = [
        totals.selectExpr(
            "year", *(f"{metric} AS {prefix}_{metric}" for metric in LINE_METRICS)
        )
        for prefix, totals in {"source": source, **targets}.items()
    ]
    merged = merge_aggregates(prefixed_totals, ["year"])
    filled = merged.selectExpr(
        "year", *(f"coalesce({column}, 0) AS {column}" for column in merged.columns[1:])
    )
    conditions = (
        f"source_{metric} = {' + '.join(f'{prefix}_{metric}' for prefix in targets)}"
        for metric in LINE_METRICS
    )
    return filled.selectExpr("*", f"{' AND '.join(conditions)} AS balanced")


def source_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the sales fact and the rejected rows, and reconcile the written tables with the extract."""
    sales = sales_extract(spark, data_dir)
    location = location or new_scratch_dir(spark, "reconciliation")
    with scratch_scope(spark):
        tables = {
            "fact_sales": build_sales_fact(valid_lines(sales)),
            "rejected_lines": invalid_lines(sales),
        }
        published = publish_tables(spark, tables, location)
    return reconcile(sales, published["fact_sales"], published["rejected_lines"])


def _aggregate_by_year(df: DataFrame, year_expr: Column) -> DataFrame:
    return df.groupBy(year_expr.alias("year")).agg(
        *(F.expr(f"{expr} AS {metric}") for metric, expr in LINE_METRICS.items())
    )

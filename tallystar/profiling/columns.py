"""Column-level profiling of the raw extracts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.numbers import LINE_AMOUNT_TYPE
from tallystar.operators import profiling
from tallystar.operators.cleaning import check_month_first, text_columns
from tallystar.operators.frames import union_with_label
from tallystar.plans.lines import valid_lines
from tallystar.sources.extracts import forecast_extract, sales_extract

CATEGORICAL_COLUMNS = (
    "color",
    "brand",
    "category",
    "subcategory",
    "education",
    "occupation",
    "country_region",
    "continent",
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in every source column of both extracts."""
    tables = _read_source_tables(spark, data_dir)
    return union_with_label(
        {name: profiling.null_profile(df) for name, df in tables.items()}, "table_name"
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and exact distinct count of every source column in both extracts."""
    tables = _read_source_tables(spark, data_dir)
    profiles = {name: profiling.cardinality_profile(df) for name, df in tables.items()}
    return union_with_label(profiles, "table_name")


def column_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of string columns is equal, to detect duplicated columns."""
    sales = sales_extract(spark, data_dir)
    return profiling.column_equality(
        sales, combinations(sorted(text_columns(sales)), 2)
    )


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values of each categorical column, in order, with their line counts."""
    domains = profiling.column_domains(
        sales_extract(spark, data_dir).select(*CATEGORICAL_COLUMNS)
    )
    return domains.withColumnRenamed("count", "order_lines")


def date_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the order dates are month-first, and count the failures by type."""
    return check_month_first(sales_extract(spark, data_dir), "order_date")


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the valid lines and the number of calendar days with no sales."""
    return profiling.date_coverage(
        valid_lines(sales_extract(spark, data_dir)), "order_date"
    )


def forecast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw forecast in one row: row count, years, country and brand counts, and total."""
    return spark.sql(
        f"""
        SELECT coalesce(sum(row_count), 0) AS row_count,
               array_join(sort_array(collect_set(forecast_year)), ',') AS forecast_years,
               count(DISTINCT country_region) AS countries,
               count(DISTINCT brand) AS brands,
               coalesce(sum(forecast), 0) AS total_forecast
        FROM (SELECT forecast_year, country_region, brand,
                     count(*) AS row_count, sum(CAST(forecast AS {LINE_AMOUNT_TYPE})) AS forecast
              FROM {{forecast}} GROUP BY ALL)
        """,
        forecast=forecast_extract(spark, data_dir),
    )


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "sales_extract": sales_extract(spark, data_dir).drop("record_no"),
        "forecast_extract": forecast_extract(spark, data_dir),
    }

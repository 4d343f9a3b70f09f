"""Build individual star schema tables directly from the extracts, without publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import union_with_label
from tallystar.plans import dimensions
from tallystar.plans.facts import build_forecast_fact
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.plans.star import build_sales_fact, build_conformed_dimensions
from tallystar.sources.extracts import forecast_extract, sales_extract


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, taking attributes from each product's first valid line."""
    return dimensions.build_product_dimension(
        _load_dimension_members(spark, data_dir, "products")
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with a customer type, null defaults and a label that disambiguates duplicate names."""
    return dimensions.build_customer_dimension(
        _load_dimension_members(spark, data_dir, "customers")
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension at city, state and country grain, with consecutive surrogate keys."""
    return dimensions.build_geography_dimension(
        _load_dimension_members(spark, data_dir, "places")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for every day of the first through last sales year, with labels and sort keys."""
    return dimensions.build_date_dimension(
        dimensions.build_year_dimension(
            _load_dimension_members(spark, data_dir, "years")
        )
    )


def dim_year_brand_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the members of the three conformed dimensions shared by sales and forecast.

    :func:`~tallystar.plans.star.build_conformed_dimensions` returns them as separate typed tables.
    """
    lines = valid_lines(sales_extract(spark, data_dir))
    conformed_dimensions = build_conformed_dimensions(
        dimensions.collect_members(lines, ["years", "products", "places"])
    )
    members_by_table = {
        name: table.selectExpr(
            f"string({table.columns[0]}) AS member", *table.columns[1:]
        )
        for name, table in conformed_dimensions.items()
    }
    return union_with_label(members_by_table, "table_name")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: the keys and measures of each valid line, with consecutive surrogate keys in source order."""
    return build_sales_fact(valid_lines(sales_extract(spark, data_dir))).drop(
        "record_no"
    )


def fact_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast fact aggregated by year, country and brand, including combinations with no sales."""
    return build_forecast_fact(forecast_cells(forecast_extract(spark, data_dir)))


def _load_dimension_members(
    spark: SparkSession, data_dir: str, member_type: str
) -> DataFrame:
    return dimensions.extract_members(
        valid_lines(sales_extract(spark, data_dir)), member_type
    )

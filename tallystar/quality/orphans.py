"""Referential integrity checks for existing and potential orphan rows in the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tallystar.operators.grouping import summarise_sets
from tallystar.operators.joins import flag_orphans
from tallystar.plans.audit import build_foreign_key_report
from tallystar.plans.dimensions import (
    collect_members,
    build_geography_dimension,
    build_year_dimension,
)
from tallystar.plans.facts import (
    IS_ORPHAN,
    flag_forecast_orphans,
    lookup_geography_keys,
)
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.plans.model import GEOGRAPHY_COLUMNS, REPORT_YEAR
from tallystar.plans.star import build_conformed_dimensions, source_keyed_dimensions
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.workspace import stage


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all ten foreign keys of the star schema before any forecast cell is rejected.

    The fact tables' primary keys are not needed for this check, so they are not generated.
    """
    lines = valid_lines(sales_extract(spark, data_dir))
    members = collect_members(lines, ["years", "products", "customers", "places"])
    geography = stage(build_geography_dimension(members["places"]), "geography")
    tables = source_keyed_dimensions(members) | {
        "dim_geography": geography,
        "fact_sales": lookup_geography_keys(lines, members["places"], geography),
        "fact_forecast": forecast_cells(forecast_extract(spark, data_dir)),
    }
    return build_foreign_key_report(tables)


def forecast_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan forecast cells, whose year, country or brand is missing from the sales dimensions."""
    lines = valid_lines(sales_extract(spark, data_dir))
    conformed_dimensions = build_conformed_dimensions(
        collect_members(lines, ["years", "products", "places"])
    )
    cells = forecast_cells(forecast_extract(spark, data_dir))
    return flag_forecast_orphans(cells, conformed_dimensions).filter(IS_ORPHAN)


def stale_dimension_orphans(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return lines with no date, product, customer or geography match in dimensions loaded before ``year``."""
    keys_by_flag = {
        "no_day": ("year",),
        "no_product": ("product_key",),
        "no_customer": ("customer_key",),
        "no_place": GEOGRAPHY_COLUMNS,
    }
    output_columns = ("record_no", "order_date", "sales_amount")
    lines = valid_lines(sales_extract(spark, data_dir)).select(
        *output_columns,
        "product_key",
        "customer_key",
        *GEOGRAPHY_COLUMNS,
        F.year("order_date").alias("year"),
    )
    is_new = F.year("order_date") >= year
    members = summarise_sets(
        lines,
        keys_by_flag,
        [F.max(~is_new).alias("is_old"), count_if(is_new).alias("count")],
    )

    flagged = lines.filter(is_new)
    for flag, join_keys in keys_by_flag.items():
        existing_members = members[flag].filter("is_old")
        stale_dimension = (
            build_year_dimension(existing_members)
            if flag == "no_day"
            else existing_members
        )
        flagged = flag_orphans(
            flagged, stale_dimension, join_keys, flag, key_counts=members[flag]
        )
    return flagged.filter(" OR ".join(keys_by_flag)).select(
        *output_columns, *keys_by_flag
    )

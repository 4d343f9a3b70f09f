"""Builders for the seven dimension tables.

The denormalized extract repeats dimension attributes on every order line, sometimes inconsistently.
The builders take each member's distinct variants and keep the one with the lowest ``record_no``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tallystar.functions.customers import (
    FILL_VALUES_BY_TYPE,
    customer_type,
    display_label,
)
from tallystar.functions.dates import calendar_attributes
from tallystar.operators.cleaning import fill_by_context
from tallystar.operators.grouping import get_first_rows, summarise_sets, variants
from tallystar.operators.joins import lookup
from tallystar.operators.numbering import with_surrogate_key
from tallystar.plans.model import (
    CUSTOMER_DETAILS,
    GEOGRAPHY_COLUMNS,
    PRODUCT_DETAILS,
    TABLES,
)
from tallystar.workspace import stage

# The order line columns for each member type. Blocks are used to assign the fact's surrogate key.
MEMBER_COLUMNS = {
    "products": ("product_key", *PRODUCT_DETAILS),
    "customers": ("customer_key", *CUSTOMER_DETAILS),
    "places": (*GEOGRAPHY_COLUMNS, "continent"),
    "years": ("year",),
    "blocks": ("block",),
}


def line_aggregates(with_amounts: bool = True) -> list[Column]:
    """Return the order line aggregates: minimum ``record_no``, optional sales and units, and line count."""
    amount_exprs = (
        ["sum(sales_amount) AS sales", "sum(quantity) AS units"] if with_amounts else []
    )
    return [
        F.expr(expr)
        for expr in (
            "min(record_no) AS record_no",
            *amount_exprs,
            "count(*) AS order_lines",
        )
    ]


def extract_members(lines_df: DataFrame, member_type: str) -> DataFrame:
    """Return the distinct variants of one member type in ``lines_df``."""
    source_df = _with_year(lines_df) if member_type == "years" else lines_df
    return variants(source_df, MEMBER_COLUMNS[member_type], "record_no")


def collect_members(
    lines_df: DataFrame, member_types: Iterable[str], with_amounts: bool = False
) -> dict[str, DataFrame]:
    """Return the distinct variants of several member types with their :func:`line_aggregates`, in one scan."""
    grouping_sets = {
        member_type: MEMBER_COLUMNS[member_type] for member_type in member_types
    }
    return summarise_sets(
        _with_year(lines_df), grouping_sets, line_aggregates(with_amounts)
    )


def build_product_dimension(products_df: DataFrame) -> DataFrame:
    """Return one row per product key."""
    return get_first_rows(
        products_df, ["product_key"], PRODUCT_DETAILS, "record_no"
    ).drop("record_no")


def build_customer_dimension(
    customers_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer key, with a type, a label and missing personal details filled in.

    Fill values depend on the type: education is not applicable to a business, but unknown for a
    person. ``existing_df`` holds stored customers to include when checking for duplicate names.
    """
    deduplicated_df = stage(deduplicate_customers(customers_df), "customers")
    labelled_df = label_customers(deduplicated_df, existing_df)
    return fill_missing_details(labelled_df).select(*TABLES["dim_customer"].columns)


def deduplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Keep each customer's earliest variant and derive ``customer_type`` from its code."""
    deduplicated_df = get_first_rows(
        customers_df, ["customer_key"], CUSTOMER_DETAILS, "record_no"
    )
    return deduplicated_df.withColumn("customer_type", customer_type())


def label_customers(
    customers_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``customer_label`` that disambiguates duplicate names across ``customers_df`` and ``existing_df``."""
    names_df = customers_df.select("customer_name")
    if existing_df is not None:
        names_df = names_df.union(existing_df.select("customer_name"))
    name_flags_df = (
        names_df.dropna()
        .groupBy("customer_name")
        .agg(F.expr("count(*) > 1 AS _shared"))
    )
    label = display_label("customer_name", "customer_code", "customer_type", "_shared")
    flagged_df = lookup(
        customers_df, name_flags_df.filter("_shared"), ["customer_name"]
    )
    return flagged_df.withColumn("customer_label", label).drop("_shared")


def fill_missing_details(customers_df: DataFrame) -> DataFrame:
    """Fill null personal details. Call this after labelling, since it replaces null names with empty strings."""
    filled_df = fill_by_context(
        customers_df, ["education", "occupation"], "customer_type", FILL_VALUES_BY_TYPE
    )
    return filled_df.fillna({"customer_name": ""})


def build_geography_dimension(locations_df: DataFrame, after: int = 0) -> DataFrame:
    """Return one row per location, with surrogate keys from ``after + 1`` ordered by country, state and city."""
    deduplicated_df = get_first_rows(
        locations_df, GEOGRAPHY_COLUMNS, ["continent"], "record_no"
    ).drop("record_no")
    return with_surrogate_key(
        deduplicated_df, "geography_key", GEOGRAPHY_COLUMNS[::-1], after
    )


def build_country_dimension(locations_df: DataFrame) -> DataFrame:
    """Return one row per country, with the continent from its earliest record."""
    return get_first_rows(
        locations_df, ["country_region"], ["continent"], "record_no"
    ).drop("record_no")


def build_brand_dimension(products_df: DataFrame) -> DataFrame:
    """Return every brand in the order lines, including those dropped by product deduplication."""
    return products_df.select("brand").distinct()


def build_year_dimension(years_df: DataFrame) -> DataFrame:
    """Return every year from the first to the last in ``years_df``, including those without sales."""
    return years_df.selectExpr("explode(sequence(min(year), max(year))) AS year")


def build_date_dimension(dim_year: DataFrame) -> DataFrame:
    """Return every day of the given years, since period comparisons also need the days without sales."""
    days_df = dim_year.selectExpr(
        "make_date(year, 1, 1) AS new_year",
        "explode(sequence(0, dayofyear(make_date(year, 12, 31)) - 1)) AS elapsed",
    ).selectExpr("date_add(new_year, elapsed) AS day")
    return days_df.withColumns(
        calendar_attributes("day", TABLES["dim_date"].columns)
    ).drop("day")


def _with_year(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("year", year("order_date"))

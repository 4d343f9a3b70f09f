"""Compute the eleven measures for any grouping and slicer selection.

==================  =====================================================================
``sales``           Sum of line amounts
``units``           Sum of quantities
``order_lines``     Line count, including duplicates
``customers``       Distinct customer count; recomputed at each grain
``sales_py``        Sales in the same period of the prior year; other filters unchanged
``yoy``             ``sales`` minus ``sales_py``; if only one is null, it counts as 0
``yoy_ratio``       ``yoy`` divided by ``sales_py``
``sales_share``     ``sales`` divided by the total for all selected products
``forecast``        Sum of planned revenue
``variance``        ``sales`` minus ``forecast``; null without a forecast
``variance_ratio``  ``variance`` divided by ``forecast``
==================  =====================================================================

Two guards return null to avoid misleading values. Both ratios are null unless exactly one year is in
scope. Forecast measures are null when grouped or filtered at a finer grain than year, country and brand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import (
    CALENDAR_ATTRIBUTES,
    calendar_attributes,
    period_start,
)
from tallystar.functions.numbers import TOTAL_AMOUNT_TYPE, ratio
from tallystar.operators.frames import union_all
from tallystar.operators.joins import merge_aggregates
from tallystar.operators.ranking import with_total
from tallystar.plans.mart import FORECAST_ATTRIBUTES, Mart, QuerySpec
from tallystar.plans.model import PRODUCT_DETAILS
from tallystar.plans.slicers import Filters, Selection, Slicer
from tallystar.workspace import stage

PRIOR_YEAR_MEASURES = ("sales_py", "yoy", "yoy_ratio")
FORECAST_MEASURES = ("forecast", "variance", "variance_ratio")
MEASURES = (
    "sales",
    "units",
    "order_lines",
    "customers",
    *PRIOR_YEAR_MEASURES,
    "sales_share",
    *FORECAST_MEASURES,
)

# Aggregate expressions for the base measures over the unioned rows. ``years_back`` is 0 for
# current-period sales, 1 for prior-year sales, and null for the forecast.
_BASE_MEASURES = {
    "sales": "sum(IF(years_back = 0, sales, NULL))",
    "units": "sum(IF(years_back = 0, units, NULL))",
    "order_lines": "coalesce(sum(IF(years_back = 0, order_lines, 0)), 0)",
    "sales_py": "sum(IF(years_back = 1, sales, NULL))",
    "forecast": "sum(forecast)",
    "one_year": "min(one_year)",
}
_CUSTOMER_MEASURES = {"customers": "coalesce(sum(customers), 0)"}


def evaluate_measures(
    mart: Mart,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    slicer: Slicer | None = None,
    calendar: range | None = None,
) -> DataFrame:
    """Compute ``measures`` grouped ``by`` model attributes, for each selection in ``slicer``.

    A group is included if it has sales or, when those measures are requested, prior-year sales or a
    forecast. Only years in ``calendar`` count; it defaults to the first through the last year with sales.
    """
    if unknown := sorted(set(measures) - set(MEASURES)):
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    slicer = slicer or Selection()
    keys = [*slicer.keys, *by]

    base_measures = _BASE_MEASURES | (
        _CUSTOMER_MEASURES if "customers" in measures else {}
    )
    sliced_df = _build_sliced_rows(mart, set(measures), by, slicer, calendar)
    result = sliced_df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in base_measures.items())
    )

    comparable = "true" if "year" in by else "one_year"
    result = with_variance(with_year_on_year(result, comparable), comparable)
    if "sales_share" in measures:
        measure_columns = dict.fromkeys(
            ["sales", *(name for name in measures if name != "sales_share")]
        )
        result = with_sales_share(result.select(*keys, *measure_columns), keys)
    return result.select(*keys, *measures)


def _build_sliced_rows(
    mart: Mart,
    measures: set[str],
    by: Sequence[str],
    slicer: Slicer,
    calendar: range | None,
) -> DataFrame:
    """Union sales, sales shifted forward one year and the forecast, then apply the slicer.

    Slicing last keeps prior-year sales available for a selected year. Forecast rows are null for all
    attributes finer than their grain, so filtering on such an attribute excludes the forecast.
    """
    needs_prior_year = not measures.isdisjoint(PRIOR_YEAR_MEASURES)
    has_forecast = not measures.isdisjoint(
        FORECAST_MEASURES
    ) and FORECAST_ATTRIBUTES.issuperset(by)
    attributes = list(dict.fromkeys(["year", *by, *slicer.attributes]))

    period = period_start(attributes)
    grain = [period, *(name for name in attributes if name not in CALENDAR_ATTRIBUTES)]
    scan_filters = (
        _include_prior_year(slicer.common_filters)
        if needs_prior_year
        else slicer.common_filters
    )
    # Count customers separately, since no other measure needs customer-level rows.
    customer_query = QuerySpec(
        list(dict.fromkeys([*by, *slicer.attributes, "customer_key"])),
        slicer.common_filters,
    )
    if "customers" in measures:
        mart = mart.prepare(QuerySpec(grain, scan_filters), customer_query)
    years = range(0)
    if needs_prior_year or has_forecast:
        mart = mart.summarise(grain, scan_filters)
        years = mart.years if calendar is None else calendar

    df = mart.sales_by(grain, scan_filters).selectExpr(
        "*",
        f"CAST(NULL AS {TOTAL_AMOUNT_TYPE}) AS forecast",
        f"explode(sequence(0, {int(needs_prior_year)})) AS years_back",
    )
    # Drop shifted rows for 29 February, which add_months would map to the 28th of the next year.
    df = df.selectExpr("*", f"add_months({period}, 12 * years_back) AS _period").filter(
        f"years_back = 0 OR (day(_period) = day({period}) AND year(_period) < {years.stop})"
    )
    df = df.withColumns(calendar_attributes("_period", attributes))
    if has_forecast:
        forecast_df = mart.forecast_by(
            [name for name in attributes if name in FORECAST_ATTRIBUTES]
        )
        df = union_all(
            [df, forecast_df.filter(f"year >= {years.start} AND year < {years.stop}")]
        )
    sliced_dfs = [slicer.apply(df, years)]
    if "customers" in measures:
        sliced_dfs.append(
            slicer.count_distinct(
                mart.sales_by(*customer_query), by, "customer_key", "customers"
            )
        )
    return union_all(sliced_dfs)


def _include_prior_year(filters: Filters) -> Filters:
    """Widen ``filters`` to cover both the selected periods and the same periods of the prior year."""
    widened_filters = {
        name: values
        for name, values in filters.items()
        if name not in CALENDAR_ATTRIBUTES
    }
    if "year" in filters:
        selected_years = {year for year in filters["year"] if year is not None}
        widened_filters["year"] = sorted(
            selected_years | {year - 1 for year in selected_years}
        )
    return widened_filters


def with_year_on_year(df: DataFrame, comparable: str = "true") -> DataFrame:
    """Add ``yoy`` from ``sales`` and ``sales_py``, and ``yoy_ratio`` where ``comparable`` is true."""
    yoy_df = df.withColumn("yoy", expr("coalesce(sales - sales_py, sales, -sales_py)"))
    return yoy_df.withColumn(
        "yoy_ratio", ratio(f"IF({comparable}, yoy, NULL)", "sales_py")
    )


def with_variance(df: DataFrame, comparable: str = "true") -> DataFrame:
    """Add ``variance`` from ``sales`` and ``forecast``, and its ratio where ``comparable`` is true."""
    variance_df = df.withColumn("variance", expr("coalesce(sales, 0) - forecast"))
    return variance_df.withColumn(
        "variance_ratio", ratio(f"IF({comparable}, variance, NULL)", "forecast")
    )


def with_sales_share(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``all_products_sales``, the total grouped by the non-product keys, and ``sales_share``."""
    non_product_keys = [
        key for key in keys if key not in ("product_key", *PRODUCT_DETAILS)
    ]
    totals_df = with_total(
        stage(df, "sales"), "sales", "all_products_sales", non_product_keys
    )
    return totals_df.withColumn("sales_share", ratio("sales", "all_products_sales"))


def join_sales_and_forecast(
    mart: Mart, by: Sequence[str], filters: Filters | None = None
) -> DataFrame:
    """Aggregate ``sales`` and ``forecast`` separately by conformed attributes, then join them.

    Unlike :func:`evaluate_measures`, this keeps the forecast for years outside the calendar.
    """
    sales = mart.sales_by(by, filters).select(*by, "sales")
    return merge_aggregates([sales, mart.forecast_by(by, filters)], by)

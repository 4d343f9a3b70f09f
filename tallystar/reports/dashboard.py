"""Build the tables for the one-page sales dashboard, for a single slicer selection or all saved views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tallystar.concurrency import run_concurrently
from tallystar.functions.dates import CALENDAR_ATTRIBUTES
from tallystar.functions.numbers import sum_columns
from tallystar.operators.frames import create_labels_df, union_with_label
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.mart import Mart, QuerySpec
from tallystar.plans.measures import FORECAST_MEASURES, MEASURES, evaluate_measures
from tallystar.plans.model import FORECAST_GRAIN, GEOGRAPHY_COLUMNS
from tallystar.plans.slicers import SavedViews, Slicer
from tallystar.reports.customers import quarter_matrix
from tallystar.reports.products import best_products
from tallystar.reports.trends import monthly_series
from tallystar.sources.releases import Releases, write_table
from tallystar.workspace import scratch_scope


def kpi_cards(
    mart: Mart,
    slicer: Slicer,
    measures: Sequence[str] = MEASURES,
    calendar: range | None = None,
) -> DataFrame:
    """Compute the KPIs for every slicer selection, including selections that match no rows."""
    kpis = evaluate_measures(mart, measures, [], slicer, calendar)
    if slicer.keys:
        kpis = slicer.settings(kpis.sparkSession).join(kpis, list(slicer.keys), "left")
    return kpis.fillna(
        0, [name for name in ("order_lines", "customers") if name in measures]
    )


def brand_chart(mart: Mart, slicer: Slicer, calendar: range | None = None) -> DataFrame:
    """Compare sales with forecast per brand for every slicer selection."""
    return evaluate_measures(
        mart, ["sales", *FORECAST_MEASURES], ["brand"], slicer, calendar
    )


def compute_view_coverage(mart: Mart, slicer: SavedViews) -> DataFrame:
    """Measure each saved view's coverage of the fact tables. The state slicer applies only to sales."""
    summary = mart.prepare(
        QuerySpec([*slicer.attributes, "product_key"]),
        QuerySpec([*slicer.attributes, "city"]),
    )
    product_sales = slicer.apply(summary.sales_by([*slicer.attributes, "product_key"]))
    city_sales = slicer.apply(summary.sales_by([*slicer.attributes, "city"]))
    forecast = slicer.without("state_province").apply(
        summary.forecast_by(FORECAST_GRAIN)
    )
    aggregates = [
        product_sales.groupBy("view_id").agg(
            *sum_columns("order_lines", "sales"),
            count_distinct("product_key").alias("products"),
        ),
        city_sales.groupBy("view_id").agg(
            count_distinct(*GEOGRAPHY_COLUMNS).alias("places")
        ),
        forecast.groupBy("view_id").agg(
            count("*").alias("forecast_cells"), *sum_columns("forecast")
        ),
        slicer.views.select("view_id"),
    ]
    return merge_aggregates(aggregates, ["view_id"]).fillna(
        0, ["order_lines", "products", "places", "forecast_cells"]
    )


def refresh_dashboard(
    spark: SparkSession,
    mart: Mart,
    slicer: Slicer,
    location: str,
    calendar: range | None = None,
) -> dict[str, DataFrame]:
    """Publish one table per visual for a user's slicers or all saved views, replacing the previous release.

    Sales are pre-aggregated at three grains in one pass: month, product and customer. Detail rows are then
    re-read only for the top customers in the matrix.
    """
    attributes = slicer.attributes
    filters = slicer.common_filters
    with scratch_scope(spark), Releases(spark, location).publish() as release_dir:
        summary = mart.prepare(
            QuerySpec(
                ["month_number", *attributes],
                {name: filters[name] for name in filters.keys() - CALENDAR_ATTRIBUTES},
            ),
            QuerySpec(["product_key", "product_name", "brand", *attributes], filters),
            QuerySpec(["customer_key", "customer_label", *attributes], filters),
        )
        builders = {
            "customer": partial(quarter_matrix, mart, slicer, totals=summary),
            "product": partial(best_products, summary, slicer),
            "kpi": partial(kpi_cards, summary, slicer, MEASURES, calendar),
            "trend": partial(monthly_series, summary, slicer),
            "brand": partial(brand_chart, summary, slicer, calendar),
        }

        def write_visual(name: str) -> DataFrame:
            return write_table(builders[name](), f"{release_dir}/{name}")

        return dict(
            zip(
                builders,
                run_concurrently(
                    spark, [partial(write_visual, name) for name in builders]
                ),
            )
        )


def get_page_metrics(
    visuals: dict[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``sales`` for each item in each published visual, with ``forecast`` where the visual shows one."""
    customer_item_expr = "string(customer_key) AS item"
    customer_totals = visuals["customer"].filter("quarter IS NULL AND category IS NULL")
    matrix_cells = visuals["customer"].dropna(subset=["quarter", "category"])
    items = {
        "kpi": visuals["kpi"].selectExpr(*keys, "'all' AS item", "sales", "forecast"),
        "trend": visuals["trend"].selectExpr(
            *keys, "printf('%04d-%02d', year, month_number) AS item", "sales"
        ),
        "brand": visuals["brand"].selectExpr(
            *keys, "brand AS item", "sales", "forecast"
        ),
        "product": visuals["product"].selectExpr(
            *keys, "string(product_key) AS item", "sales"
        ),
        "customer": customer_totals.selectExpr(*keys, customer_item_expr, "sales"),
        "matrix": matrix_cells.selectExpr(
            *keys, customer_item_expr, "quarter", "category", "sales"
        ),
    }
    return union_with_label(items, "visual").select(
        *keys, "visual", "item", "quarter", "category", "sales", "forecast"
    )


def get_headline_metrics(visuals: dict[str, DataFrame], year: int) -> DataFrame:
    """Return sales in ``year`` and the comparison baseline for each item in each published visual."""
    kpi = visuals["kpi"]
    total_sales = kpi.select("sales").scalar()
    months = visuals["trend"].selectExpr(
        "string(month_number) AS item",
        f"IF(year = {year:d}, sales, NULL) AS sales",
        f"IF(year = {year - 1:d}, sales, NULL) AS comparison",
    )
    products = visuals["product"].selectExpr("string(product_key) AS item", "sales")
    customers = visuals["customer"].filter("quarter IS NULL AND category IS NULL")
    items = {
        "kpi": kpi.selectExpr("'all' AS item", "sales", "forecast AS comparison"),
        "trend": merge_aggregates(
            [
                months,
                create_labels_df(kpi.sparkSession, "item", map(str, range(1, 13))),
            ],
            ["item"],
        ),
        "brand": visuals["brand"].selectExpr(
            "brand AS item", "sales", "forecast AS comparison"
        ),
        "product": products.withColumn("comparison", total_sales),
        "customer": customers.selectExpr(
            "string(customer_key) AS item", "sales"
        ).withColumn("comparison", total_sales),
    }
    return union_with_label(items, "visual")

"""Job entry points that run each report on a directory of extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.loading.full_load import open_or_load
from tallystar.plans.mart import ExtractMart, Mart, StarMart
from tallystar.plans.measures import MEASURES, evaluate_measures
from tallystar.plans.model import FORECAST_GRAIN, REPORT_YEAR
from tallystar.plans.slicers import Filters, SavedViews, Selection
from tallystar.reports import customers, dashboard, forecast, products, trends
from tallystar.sources.extracts import forecast_extract, read_input, sales_extract
from tallystar.workspace import new_scratch_dir


def measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = FORECAST_GRAIN,
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate measures for a grouping and filters. Defaults to all eleven by year, country and brand."""
    return evaluate_measures(
        _build_mart(spark, data_dir), measures, by, Selection(filters)
    )


def published_measures(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Evaluate a year's measures by continent and brand on the star schema at ``location``, loading it if missing."""
    star = open_or_load(spark, data_dir, location)
    return evaluate_measures(
        StarMart(star.tables),
        MEASURES,
        ["continent", "brand"],
        Selection({"year": [year]}),
    )


def base_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units, lines and distinct customers by year, country and brand, with all subtotals."""
    return trends.build_measures_cube(
        _build_sales_mart(spark, data_dir), FORECAST_GRAIN
    )


def brand_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly sales with the same month of the prior year."""
    return trends.compute_year_on_year(
        _build_sales_mart(spark, data_dir), ["brand", "year", "month_number"]
    )


def customer_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year sales per customer, including new and lapsed customers."""
    return trends.compute_year_on_year(
        _build_sales_mart(spark, data_dir), ["customer_key", "year"]
    )


def brand_sales_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose each brand's year-on-year sales change into new products, lost products, volume and price."""
    return trends.build_price_volume_bridge(
        _build_sales_mart(spark, data_dir), ["brand"], year
    )


def daily_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's sales on every calendar day with the same date in the prior year."""
    return trends.compare_daily_to_prior_year(
        _build_sales_mart(spark, data_dir), "country_region"
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for each saved view's trend chart, with one series per year."""
    return trends.monthly_series(
        _build_sales_mart(spark, data_dir), _views(spark, data_dir)
    )


def drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales and forecast at their shared grain of year, country and brand."""
    return forecast.compute_variance_at_forecast_grain(_build_mart(spark, data_dir))


def forecast_variance_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast variance for every subtotal. The ratio is null for multi-year subtotals."""
    return forecast.compute_variance_subtotals(_build_mart(spark, data_dir))


def forecast_reconciliation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile a year's actual sales against its forecast as the final business check."""
    return forecast.compute_year_variance(_build_mart(spark, data_dir), year)


def country_vs_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the forecast variance per country and flag targets below prior-year sales."""
    return forecast.compute_variance_by_country(_build_mart(spark, data_dir), year)


def forecast_grain_guard(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Drill down from country to state and month, leaving the forecast null below its grain."""
    return forecast.build_country_drill_down(_build_mart(spark, data_dir), year)


def product_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of sales within each year and country."""
    return products.compute_product_shares(
        _build_sales_mart(spark, data_dir), ["year", "country_region"]
    )


def top_products(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top-selling products for each saved view, with their share of the view's total sales."""
    return products.best_products(
        _build_sales_mart(spark, data_dir), _views(spark, data_dir), size
    )


def sales_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the colour parsed from the product name suffix."""
    return products.aggregate_by_colour(
        _build_sales_mart(spark, data_dir), read_input(spark, data_dir, "colour_words")
    )


def top_product_families(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top-selling product families, aggregated across colour variants."""
    colours_df = read_input(spark, data_dir, "colour_words")
    return products.get_top_product_families(
        _build_sales_mart(spark, data_dir), colours_df, size
    )


def customer_quarter_matrix(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, size: int = 10
) -> DataFrame:
    """Return quarterly sales for a year's top customers, by customer label with a category drill-down."""
    return customers.quarter_matrix(
        _build_sales_mart(spark, data_dir), Selection({"year": [year]}), size
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, size: int = 10
) -> DataFrame:
    """Compute the share of a year's revenue from business accounts and from the top customers."""
    return customers.compute_sales_concentration(
        _build_sales_mart(spark, data_dir), year, size
    )


def customer_pareto(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute a year's Pareto curve: each customer's rank and the cumulative share of revenue."""
    return customers.compute_pareto_curve(_build_sales_mart(spark, data_dir), year)


def purchase_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's yearly spend that falls in their top two quarters."""
    return customers.compute_yearly_purchase_patterns(
        _build_sales_mart(spark, data_dir)
    )


def demographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer type, education and occupation. Demographics cover little of the business."""
    return customers.summarize_demographics(_build_sales_mart(spark, data_dir))


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sales and forecast that match each saved view's filters."""
    return dashboard.compute_view_coverage(
        _build_mart(spark, data_dir), _views(spark, data_dir)
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards for each saved view, with nulls for comparisons that do not apply."""
    measures = [name for name in MEASURES if name != "sales_share"]
    return dashboard.kpi_cards(
        _build_mart(spark, data_dir), _views(spark, data_dir), measures
    )


def brand_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sales with the forecast for each saved view's brand chart."""
    return dashboard.brand_chart(_build_mart(spark, data_dir), _views(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish a year's dashboard tables and return their headline metrics."""
    location = location or new_scratch_dir(spark, "dashboard")
    selection = Selection({"year": [year]})
    calendar_years = range(year - 1, year + 1)
    visuals = dashboard.refresh_dashboard(
        spark, _build_mart(spark, data_dir), selection, location, calendar_years
    )
    return dashboard.get_headline_metrics(visuals, year)


def dashboard_under_slicers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Publish the full dashboard for every saved view, or for ``filters``, and return all its metrics."""
    slicer = _views(spark, data_dir) if filters is None else Selection(filters)
    location = location or new_scratch_dir(spark, "dashboard")
    visuals = dashboard.refresh_dashboard(
        spark, _build_mart(spark, data_dir), slicer, location
    )
    return dashboard.get_page_metrics(visuals, slicer.keys)


def _build_sales_mart(spark: SparkSession, data_dir: str) -> Mart:
    return ExtractMart(sales_extract(spark, data_dir))


def _build_mart(spark: SparkSession, data_dir: str) -> Mart:
    return ExtractMart(
        sales_extract(spark, data_dir), forecast_extract(spark, data_dir)
    )


def _views(spark: SparkSession, data_dir: str) -> SavedViews:
    return SavedViews(read_input(spark, data_dir, "slicer_choices"))

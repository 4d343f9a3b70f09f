"""Audit reports stored alongside each published release of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.errors import DataQualityError
from tallystar.functions.customers import BUSINESS, INDIVIDUAL
from tallystar.functions.numbers import sum_columns
from tallystar.loading.cleaning import colour_check
from tallystar.loading.publication import PublishedStar
from tallystar.operators.cleaning import check_month_first
from tallystar.operators.figures import compute_metrics
from tallystar.operators.frames import union_all
from tallystar.plans.audit import LINE_METRICS
from tallystar.plans.lines import get_rejected_forecast_rows, invalid_lines
from tallystar.plans.measures import with_variance
from tallystar.profiling.customers import crosscheck_types


def require_month_first(sales: DataFrame) -> None:
    """Raise if the export has day-first dates, since days up to the 12th would load with day and month swapped."""
    check = check_month_first(sales, "order_date").first()
    if not check.month_first:
        raise DataQualityError(
            f"{check.day_first} order dates are day-first; one starts with {check.max_first}"
        )


def build_source_reports(sales: DataFrame, forecast: DataFrame) -> dict[str, DataFrame]:
    """Build the reports that depend only on the raw extracts."""
    return {
        "classification_crosscheck": crosscheck_types(sales),
        "rejected_lines": invalid_lines(sales),
        "rejected_forecast": get_rejected_forecast_rows(forecast),
        "colour_check": colour_check(sales),
        "date_check": check_month_first(sales, "order_date"),
    }


def business_reconciliation(
    yearly_sales: DataFrame, forecast_fact: DataFrame
) -> DataFrame:
    """Compare sales with forecast by year. The grand total row has a null year and no ratio."""
    forecast = forecast_fact.selectExpr("year", "forecast_amount AS forecast")
    facts = union_all([yearly_sales.select("year", "sales"), forecast])
    return with_variance(
        facts.rollup("year").agg(*sum_columns("sales", "forecast")),
        comparable="year IS NOT NULL",
    )


def get_summary_metrics(star: PublishedStar, year: int) -> DataFrame:
    """Return the key metrics from the four stored reports, one ``metric`` per row."""

    def if_customer_type(customer_type: str, expr: str) -> str:
        return f"IF(customer_type = '{customer_type}', {expr}, NULL)"

    total_columns = [
        f"{prefix}_{name}"
        for prefix in ("source", "stored", "rejected")
        for name in LINE_METRICS
    ]
    business_metrics = {
        "sales": "sales",
        "forecast": "forecast",
        "variance": "coalesce(variance, sales)",
    }
    metric_dfs = [
        compute_metrics(
            star.report("source_reconciliation"),
            "figure",
            **{name: f"sum({name})" for name in total_columns},
        ),
        compute_metrics(
            star.report("business_reconciliation").filter(col("year") == year),
            "figure",
            **{
                f"{name}_{year}": f"sum({expr})"
                for name, expr in business_metrics.items()
            },
        ),
        compute_metrics(
            star.report("date_check"), "figure", day_first="sum(day_first)"
        ),
        compute_metrics(
            star.report("classification_crosscheck"),
            "figure",
            named_businesses=f"sum({if_customer_type(BUSINESS, 'IF(has_name, customers, 0)')})",
            nameless_individuals=f"sum({if_customer_type(INDIVIDUAL, 'IF(has_name, 0, customers)')})",
            ranges_overlap=f"""int(min({if_customer_type(BUSINESS, 'min_key')}) <= max({if_customer_type(INDIVIDUAL, 'max_key')})
                AND min({if_customer_type(INDIVIDUAL, 'min_key')}) <= max({if_customer_type(BUSINESS, 'max_key')}))""",
        ),
    ]
    return union_all(metric_dfs).withColumnRenamed("name", "metric")

"""Strict load: any data quality violation rejects the entire load instead of quarantining rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year

from tallystar.errors import DataQualityError
from tallystar.functions.dates import parse_month_first_date
from tallystar.loading.full_load import load_star
from tallystar.operators.cleaning import trim_text
from tallystar.operators.figures import compute_metrics
from tallystar.operators.frames import union_all
from tallystar.operators.grouping import get_first_rows, summarise_sets
from tallystar.plans.facts import IS_ORPHAN, flag_forecast_orphans
from tallystar.plans.lines import get_rejected_forecast_rows, line_error_conditions
from tallystar.plans.model import FORECAST_GRAIN
from tallystar.plans.star import build_conformed_dimensions
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sources.releases import publish_tables
from tallystar.workspace import checkpoint, new_scratch_dir, scratch_scope


class LoadRejectedError(DataQualityError):
    """Raised when a strict load fails a data quality check. ``report`` holds the published guard report."""

    def __init__(self, violations: dict[str, int], report: DataFrame) -> None:
        super().__init__(f"the strict load was refused: {violations}")
        self.report = report


def count_guard_violations(sales: DataFrame, forecast: DataFrame) -> DataFrame:
    """Count ``violations`` independently for each of the eight data quality checks, scanning sales once."""
    error_conditions = line_error_conditions()
    flagged_sales = trim_text(sales).withColumns(
        {**error_conditions, "year": year(parse_month_first_date("order_date"))}
    )
    members = summarise_sets(
        flagged_sales,
        {
            "years": ["year", *error_conditions],
            "products": ["brand"],
            "places": ["country_region", "continent"],
            "customers": ["customer_key", "customer_code"],
        },
        [F.min("record_no").alias("record_no"), count("*").alias("count")],
    )
    keyed_customers = members["customers"].dropna(subset=["customer_key"])
    first_codes = get_first_rows(
        keyed_customers, ["customer_key"], ["customer_code"], "record_no"
    )
    cleaned_forecast = trim_text(forecast.dropna()).withColumnRenamed(
        "forecast_year", "year"
    )
    flagged_forecast = flag_forecast_orphans(
        cleaned_forecast.groupBy(*FORECAST_GRAIN).count(),
        build_conformed_dimensions(members),
    )
    continents_per_country = (
        members["places"].dropna().groupBy("country_region").count()
    )
    customers_per_code = first_codes.dropna().groupBy("customer_code").count()
    guard_counts = [
        compute_metrics(
            members["years"],
            "violations",
            **{
                error_name: f"sum(IF({error_name}, count, 0))"
                for error_name in error_conditions
            },
        ),
        compute_metrics(
            continents_per_country, "violations", two_continents="count_if(count > 1)"
        ),
        compute_metrics(
            customers_per_code, "violations", shared_code="count_if(count > 1)"
        ),
        compute_metrics(
            get_rejected_forecast_rows(forecast),
            "violations",
            forecast_missing="count(*)",
        ),
        compute_metrics(
            flagged_forecast.filter(IS_ORPHAN),
            "violations",
            forecast_orphan="sum(count)",
        ),
    ]
    return union_all(guard_counts).selectExpr(
        "name AS guard", "bigint(violations) AS violations"
    )


def load_strict(
    sales: DataFrame, forecast: DataFrame, location: str, **options: bool | str | None
) -> DataFrame:
    """Publish the star schema if all data quality checks pass; otherwise raise :class:`LoadRejectedError`.

    In both cases the guard report is published at ``<location>/guards``. ``options`` are passed to
    :func:`~tallystar.loading.full_load.load_star`.
    """
    spark = sales.sparkSession
    with scratch_scope(spark):
        guard_counts = checkpoint(count_guard_violations(sales, forecast))
        violations = dict(guard_counts.filter("violations > 0").collect())
        if not violations:
            load_star(sales, forecast, location, unique_codes=True, **options)
        guard_results = guard_counts.withColumn("published", lit(not violations))
        report = publish_tables(
            spark, {"guard_report": guard_results}, f"{location}/guards"
        )["guard_report"]
    if violations:
        raise LoadRejectedError(violations, report)
    return report


def star_strict_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Attempt a strict load and return its guard report, even if the load is rejected."""
    sales = sales_extract(spark, data_dir)
    forecast = forecast_extract(spark, data_dir)
    try:
        return load_strict(sales, forecast, location or new_scratch_dir(spark, "star"))
    except LoadRejectedError as error:
        return error.report

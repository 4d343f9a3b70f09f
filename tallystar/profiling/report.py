"""Run the full profiling pass as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.concurrency import run_concurrently
from tallystar.functions.dates import ends_in_year
from tallystar.operators import duplicates, profiling
from tallystar.operators.cleaning import derive_amount
from tallystar.operators.figures import compute_metrics
from tallystar.operators.frames import union_with_label, union_all
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.model import REPORT_YEAR
from tallystar.profiling.customers import named_segments
from tallystar.profiling.repeats import (
    get_top_duplicate_groups,
    aggregate_forecast_by_year,
    compute_yearly_dedup_impact,
)
from tallystar.sources.extracts import SALES_COLUMNS, forecast_extract, sales_extract
from tallystar.sources.releases import Releases, write_table, write_tables
from tallystar.workspace import new_scratch_dir, scratch_scope, stage


def profile_extracts(
    sales: DataFrame, forecast: DataFrame, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Publish the profiles supporting each cleaning decision to ``location`` and return summary metrics."""
    spark = sales.sparkSession
    with scratch_scope(spark), Releases(spark, location).publish() as release_dir:
        row_profiles, duplicate_profiles = run_concurrently(
            spark,
            [
                lambda: write_tables(
                    spark, _profile_rows(sales, forecast), release_dir
                ),
                lambda: write_tables(
                    spark, _profile_duplicate_groups(sales, forecast, year), release_dir
                ),
            ],
        )
        return write_table(
            _build_summary_metrics(row_profiles | duplicate_profiles, year),
            f"{release_dir}/headlines",
        )


def extract_profile_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Profile both extracts, write the results, and return the eleven summary metrics."""
    sales = sales_extract(spark, data_dir)
    forecast = forecast_extract(spark, data_dir)
    return profile_extracts(
        sales, forecast, location or new_scratch_dir(spark, "profile"), year
    )


def _profile_rows(sales: DataFrame, forecast: DataFrame) -> dict[str, DataFrame]:
    null_profiles = {
        "sales_extract": profiling.null_profile(sales.select(*SALES_COLUMNS)),
        "forecast_extract": profiling.null_profile(forecast),
    }
    return {
        "null_counts": union_with_label(null_profiles, "table_name"),
        "colour_check": profiling.column_equality(sales, [("color", "subcategory")]),
        "name_pattern": profiling.profile_null_patterns(
            sales, "customer_key", ["customer_name"]
        ),
        "named_segments": named_segments(sales),
    }


def _profile_duplicate_groups(
    sales: DataFrame, forecast: DataFrame, year: int
) -> dict[str, DataFrame]:
    """Build the profiles derived from the deduplicated rows, which are materialized once and reused."""
    duplicate_groups = stage(
        duplicates.deduplicate_with_counts(sales, "record_no"), "distinct-rows"
    )
    cardinality_profiles = {
        "sales_extract": profiling.cardinality_profile(
            duplicate_groups.select(*SALES_COLUMNS)
        ),
        "forecast_extract": profiling.cardinality_profile(forecast),
    }
    report_year_groups = derive_amount(
        duplicate_groups.filter(ends_in_year("order_date", year))
    )
    return {
        "distinct_counts": union_with_label(cardinality_profiles, "table_name"),
        "most_repeated": get_top_duplicate_groups(duplicate_groups),
        "repeat_histogram": duplicates.repeat_histogram(duplicate_groups),
        "yearly_revenue": merge_aggregates(
            [
                compute_yearly_dedup_impact(duplicate_groups),
                aggregate_forecast_by_year(forecast),
            ],
            ["year"],
        ),
        "report_year": duplicates.dedup_impact(report_year_groups, [], "sales_amount"),
    }


def _build_summary_metrics(profiles: dict[str, DataFrame], year: int) -> DataFrame:
    yearly = profiles["yearly_revenue"]
    unnamed_segment = profiles["named_segments"].filter("NOT has_name")
    report_year_exprs = {
        f"sales_{year}": "sum(sales_kept)",
        f"sales_{year}_distinct": "sum(sales_deduplicated)",
    }
    metrics = [
        compute_metrics(
            yearly,
            "figure",
            rows="sum(lines_kept)",
            distinct_rows="sum(lines_deduplicated)",
        ),
        compute_metrics(
            profiles["colour_check"], "figure", color_is_subcategory="sum(equal_rows)"
        ),
        compute_metrics(
            unnamed_segment,
            "figure",
            nameless_rows="sum(records)",
            nameless_sales="sum(revenue)",
        ),
        compute_metrics(
            profiles["name_pattern"],
            "figure",
            customers="sum(entities)",
            never_named="sum(never_filled)",
            sometimes_named="sum(mixed)",
        ),
        compute_metrics(profiles["report_year"], "figure", **report_year_exprs),
        compute_metrics(
            yearly.filter(col("year") == year),
            "figure",
            **{f"forecast_{year}": "sum(forecast)"},
        ),
    ]
    return union_all(metrics).withColumnRenamed("name", "metric")

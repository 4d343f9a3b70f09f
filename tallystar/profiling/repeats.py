"""Profile duplicate rows to determine whether they are errors.

The source has no order number, so two legitimate orders can be identical. The independently produced
forecast indicates whether duplicates should be kept. Rows are compared raw, before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tallystar.functions.customers import customer_type
from tallystar.functions.dates import ends_in_year, extract_year
from tallystar.functions.numbers import LINE_AMOUNT_TYPE, ratio, rounded_ratio, total
from tallystar.operators import duplicates
from tallystar.operators.cleaning import derive_amount, trim_text
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.lines import forecast_cells
from tallystar.plans.model import REPORT_YEAR
from tallystar.sources.extracts import forecast_extract, sales_extract


def get_top_duplicate_groups(duplicate_groups: DataFrame, size: int = 5) -> DataFrame:
    """Return the largest duplicate groups with the columns that describe the order."""
    return duplicates.most_repeated(duplicate_groups, "record_no", size).selectExpr(
        "repeat_rank",
        "copies",
        "record_no AS first_record_no",
        "customer_code",
        "product_name",
        "order_date",
        "quantity",
        "net_price",
    )


def compute_yearly_dedup_impact(duplicate_groups: DataFrame) -> DataFrame:
    """Compare line counts and revenue before and after deduplication, by the date string's year suffix."""
    with_year = derive_amount(duplicate_groups).withColumn(
        "year", extract_year("order_date")
    )
    return duplicates.dedup_impact(with_year, ["year"], "sales_amount")


def aggregate_forecast_by_year(forecast: DataFrame) -> DataFrame:
    """Sum the raw ``forecast`` per ``year``, including rows without a country or brand."""
    return forecast.groupBy(col("forecast_year").alias("year")).agg(
        total(f"CAST(forecast AS {LINE_AMOUNT_TYPE})").alias("forecast")
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract, keeping the first row and the row count of each duplicate group."""
    return duplicates.deduplicate_with_counts(
        sales_extract(spark, data_dir), "record_no"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the raw extract."""
    return duplicates.duplicate_summary(dedup_rows(spark, data_dir))


def duplicates_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by customer type, to compare business accounts with individuals."""
    duplicate_groups = trim_text(dedup_rows(spark, data_dir), ["customer_code"])
    classified = duplicate_groups.withColumn("customer_type", customer_type())
    return duplicates.duplicate_summary(classified, ["customer_type"])


def most_repeated_rows(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the most frequently duplicated raw rows."""
    return get_top_duplicate_groups(dedup_rows(spark, data_dir), size)


def repeat_histogram(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a histogram of distinct rows by occurrence count, limited to the lowest ``size`` buckets."""
    return duplicates.repeat_histogram(dedup_rows(spark, data_dir)).limit(size)


def dedup_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly line counts and revenue before and after deduplication."""
    return compute_yearly_dedup_impact(dedup_rows(spark, data_dir))


def dedup_scenarios_vs_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute a year's revenue-to-forecast ratio before and after deduplication."""
    actuals = duplicates.dedup_impact(
        _get_duplicate_groups_for_year(spark, data_dir, year), [], "sales_amount"
    )
    forecast = aggregate_forecast_by_year(forecast_extract(spark, data_dir)).filter(
        col("year") == year
    )
    scenarios = merge_aggregates([actuals, forecast.select("forecast")], []).selectExpr(
        "stack(2, 'keep', sales_kept, 'deduplicate', sales_deduplicated) AS (scenario, sales)",
        "coalesce(forecast, 0) AS forecast",
    )
    return scenarios.withColumn(
        "times_forecast", rounded_ratio("sales", "forecast", places=2)
    )


def dedup_forecast_error(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the mean relative error of a year's positive forecast cells before and after deduplication."""
    cell_keys = ["country_region", "brand"]
    duplicate_groups = trim_text(
        _get_duplicate_groups_for_year(spark, data_dir, year), cell_keys
    )
    forecast = forecast_cells(forecast_extract(spark, data_dir)).filter(
        col("year") == year
    )
    cells = merge_aggregates(
        [
            duplicates.dedup_impact(duplicate_groups, cell_keys, "sales_amount"),
            forecast.drop("year"),
        ],
        cell_keys,
    )
    errors = cells.filter("forecast_amount > 0").agg(
        count("*").alias("cells"),
        *(
            avg(
                ratio(
                    f"abs(coalesce({column}, 0) - forecast_amount)", "forecast_amount"
                )
            ).alias(column)
            for column in ("sales_kept", "sales_deduplicated")
        ),
    )
    return errors.selectExpr(
        "stack(2, 'keep', cells, sales_kept, 'deduplicate', cells, sales_deduplicated)"
        " AS (scenario, cells, mean_error)"
    )


def _get_duplicate_groups_for_year(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    sales = sales_extract(spark, data_dir).filter(ends_in_year("order_date", year))
    return derive_amount(duplicates.deduplicate_with_counts(sales, "record_no"))

"""Report the violations that would result from loading the extracts without rejecting invalid rows.

The simulated tables are never written. Each check reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallystar.functions.dates import parse_month_first_date
from tallystar.functions.numbers import sum_columns
from tallystar.operators import constraints
from tallystar.operators.cleaning import derive_amount, parse_dates, trim_text
from tallystar.operators.figures import compare_metrics, compute_metrics
from tallystar.operators.frames import union_with_label, union_all
from tallystar.operators.grouping import get_first_rows, variants
from tallystar.operators.joins import measure_join_impact
from tallystar.plans.dimensions import MEMBER_COLUMNS
from tallystar.plans.model import GEOGRAPHY_COLUMNS, PRODUCT_DETAILS, TABLES
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sources.releases import publish_tables
from tallystar.workspace import checkpoint, new_scratch_dir, scratch_scope

_FORECAST_KEY = ("forecast_year", "country_region", "brand")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which required columns of the star schema would contain nulls."""
    lines = _read_unvalidated_lines(spark, data_dir)
    forecast = trim_text(forecast_extract(spark, data_dir))
    tables = {
        "dim_product": _get_first_lines(lines, "product_key", *PRODUCT_DETAILS).drop(
            "record_no"
        ),
        "dim_customer": _get_first_lines(lines, "customer_key", "customer_code").drop(
            "record_no"
        ),
        "dim_geography": lines.select(*MEMBER_COLUMNS["places"]).distinct(),
        "fact_sales": parse_dates(lines, "order_date").select(
            "order_date",
            "product_key",
            "customer_key",
            "quantity",
            "net_price",
            "sales_amount",
        ),
        "fact_forecast": forecast.groupBy(*_FORECAST_KEY).agg(
            F.sum("forecast").alias("forecast_amount")
        ),
    }
    return union_with_label(
        {name: constraints.check_not_null(df) for name, df in tables.items()},
        "table_name",
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's primary and unique keys against candidate rows from the extracts."""
    lines = _read_unvalidated_lines(spark, data_dir)

    def select_member_keys(columns: tuple[str, ...], *key_columns: str) -> DataFrame:
        return lines.select(*columns).distinct().select(*key_columns)

    customers = _get_first_lines(
        lines.dropna(subset=["customer_key"]), "customer_key", "customer_code"
    )
    return constraints.check_unique(
        {
            "product_key": select_member_keys(
                MEMBER_COLUMNS["products"], "product_key"
            ),
            "customer_key": select_member_keys(
                MEMBER_COLUMNS["customers"], "customer_key"
            ),
            "customer_code": customers.select("customer_code"),
            "country_region": select_member_keys(
                ("country_region", "continent"), "country_region"
            ),
            "geography": select_member_keys(
                MEMBER_COLUMNS["places"], *GEOGRAPHY_COLUMNS
            ),
            "forecast_cell": trim_text(forecast_extract(spark, data_dir)).select(
                *_FORECAST_KEY
            ),
        }
    )


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for lines with non-positive measures and customers that cannot be classified."""
    lines = _read_unvalidated_lines(spark, data_dir)
    customers = _get_first_lines(
        lines.dropna(subset=["customer_key"]), "customer_key", "customer_code"
    )
    customer_rules = {"customer_type_accepted": "customer_code IS NOT NULL"}
    report = union_all(
        [
            constraints.check_predicates(
                lines, TABLES["fact_sales"].rules, "record_no"
            ),
            constraints.check_predicates(customers, customer_rules, "record_no"),
        ]
    )
    return report.withColumnRenamed("first_violation", "first_record_no")


def geography_lookup_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the geography key lookup would fan out or drop lines, and report the affected revenue."""
    geography_totals = checkpoint(
        _read_unvalidated_lines(spark, data_dir)
        .groupBy(*MEMBER_COLUMNS["places"])
        .agg(count("*").alias("order_lines"), F.sum("sales_amount").alias("sales"))
    )
    return measure_join_impact(
        geography_totals, geography_totals, GEOGRAPHY_COLUMNS, "order_lines", ["sales"]
    )


def validation_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and return all post-load checks for an unvalidated star schema, with an overall pass flag."""
    location = location or new_scratch_dir(spark, "validation")
    with scratch_scope(spark):
        report = _run_reconciliation_checks(
            _read_unvalidated_lines(spark, data_dir)
        ).selectExpr("*", "bool_and(passed) OVER () AS all_passed")
        return publish_tables(spark, {"validation_report": report}, location)[
            "validation_report"
        ]


def _run_reconciliation_checks(lines: DataFrame) -> DataFrame:
    geography_totals = checkpoint(_aggregate_by_geography(lines))
    products = lines.select("product_key").distinct()
    customers = _get_first_lines(lines, "customer_key", "customer_code")
    return compare_metrics(
        compute_metrics(
            geography_totals,
            "expected",
            row_count="sum(order_lines)",
            quantity="sum(units)",
            revenue="bround(sum(sales), 2)",
            calendar="0",
            geography_keys="sum(geography_rows)",
        ),
        compute_metrics(
            geography_totals,
            "actual",
            row_count="sum(order_lines * copies)",
            quantity="sum(units * copies)",
            revenue="bround(sum(sales * copies), 2)",
            calendar="sum(undated * copies)",
            geography_keys=f"count({', '.join(GEOGRAPHY_COLUMNS)})",
        ),
        products.selectExpr(
            "'product_keys' AS name",
            "count(*) AS expected",
            "count(product_key) AS actual",
        ),
        customers.selectExpr("""stack(2, 'customer_keys', count(*), count(customer_key),
                        'classified_customers', count(*), count(customer_code))
               AS (name, expected, actual)"""),
    )


def _aggregate_by_geography(lines: DataFrame) -> DataFrame:
    """Aggregate totals per geography, with the lookup's fan-out factor in ``copies``."""
    variant_totals = lines.groupBy(*MEMBER_COLUMNS["places"]).agg(
        count("*").alias("order_lines"),
        F.sum("quantity").alias("units"),
        F.sum("sales_amount").alias("sales"),
        (count("*") - count(parse_month_first_date("order_date"))).alias("undated"),
    )
    return variant_totals.groupBy(*GEOGRAPHY_COLUMNS).agg(
        *sum_columns("order_lines", "units", "sales", "undated"),
        count("*").alias("geography_rows"),
        expr(f"greatest(count({', '.join(GEOGRAPHY_COLUMNS)}), 1) AS copies"),
    )


def _read_unvalidated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_amount(trim_text(sales_extract(spark, data_dir)))


def _get_first_lines(lines: DataFrame, key: str, *columns: str) -> DataFrame:
    return get_first_rows(
        variants(lines, [key, *columns], "record_no"), [key], columns, "record_no"
    )

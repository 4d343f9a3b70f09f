"""Clean raw extract rows into valid order lines and forecast aggregates, and identify rejected rows.

A line is valid if, after trimming whitespace, it has a valid M/D/YYYY date, a positive quantity and
price, and no null required columns. Duplicate lines are real orders and are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from tallystar.functions.customers import customer_type
from tallystar.functions.dates import is_day_first, parse_month_first_date
from tallystar.functions.numbers import LINE_AMOUNT_TYPE
from tallystar.functions.rows import evaluate_once
from tallystar.functions.text import trim_whitespace
from tallystar.operators.cleaning import derive_amount, parse_dates, trim_text
from tallystar.plans.model import FORECAST_GRAIN
from tallystar.sources.extracts import FORECAST_COLUMNS, SALES_COLUMNS

OPTIONAL_COLUMNS = ("color", "customer_name", "education", "occupation")
REQUIRED_COLUMNS = tuple(
    column for column in SALES_COLUMNS if column not in OPTIONAL_COLUMNS
)
_COMPLETE_AND_POSITIVE = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS),
        "quantity > 0",
        "net_price > 0",
    ]
)


def valid_lines(sales: DataFrame) -> DataFrame:
    """Return valid lines with trimmed text, a parsed date, ``sales_amount`` and ``customer_type``.

    ``color`` is dropped because the source fills it with the subcategory. Supports streaming DataFrames.
    """
    filtered_df = sales.filter(_COMPLETE_AND_POSITIVE).drop("color")
    parsed_df = parse_dates(trim_text(filtered_df), "order_date").filter(
        "order_date IS NOT NULL"
    )
    return derive_amount(parsed_df).withColumn("customer_type", customer_type())


def line_error_conditions(date_column: str = "order_date") -> dict[str, Column]:
    """Return a condition for each validation error. A line may match more than one.

    ``date_column`` must contain trimmed strings.
    """
    return {
        "day_first": is_day_first(date_column),
        "bad_date": parse_month_first_date(date_column).isNull(),
        "missing_value": first_null_column(REQUIRED_COLUMNS).isNotNull(),
        "not_positive": expr("quantity <= 0 OR net_price <= 0"),
    }


def first_null_column(columns: tuple[str, ...]) -> Column:
    """Return the name of the first null column among ``columns`` for each row."""
    cases = " ".join(f"WHEN {column} IS NULL THEN '{column}'" for column in columns)
    return expr(f"CASE {cases} END")


def invalid_lines(sales: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`valid_lines`, with ``reason`` and ``column_name`` added."""
    is_valid = (
        expr(_COMPLETE_AND_POSITIVE) & parse_month_first_date("_date").isNotNull()
    )
    return validate_lines(
        sales.withColumn("_date", trim_whitespace("order_date"))
        .filter(~is_valid)
        .drop("_date")
    )


def validate_lines(sales: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` and ``column_name`` to every raw row; both are null for valid rows."""
    error_conditions = line_error_conditions("_date")
    reason = coalesce(
        *(
            when(error_conditions[name], name)
            for name in ("missing_value", "day_first", "bad_date", "not_positive")
        )
    )
    invalid_column = (
        when(expr("reason = 'missing_value'"), first_null_column(REQUIRED_COLUMNS))
        .when(
            expr("reason = 'not_positive'"),
            expr("IF(quantity <= 0, 'quantity', 'net_price')"),
        )
        .when(expr("reason IS NOT NULL"), "order_date")
    )
    validated_df = sales.withColumn("_date", trim_whitespace("order_date")).withColumn(
        "reason", evaluate_once(reason)
    )
    return validated_df.withColumn("column_name", invalid_column).drop("_date")


def forecast_cells(forecast: DataFrame) -> DataFrame:
    """Drop rows with nulls, trim text and aggregate ``forecast_amount`` by year, country and brand."""
    cleaned_df = trim_text(forecast.dropna()).withColumnRenamed("forecast_year", "year")
    return cleaned_df.groupBy(*FORECAST_GRAIN).agg(
        expr(f"sum(CAST(forecast AS {LINE_AMOUNT_TYPE})) AS forecast_amount")
    )


def get_rejected_forecast_rows(forecast: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`forecast_cells`, with ``reason`` and ``column_name`` added."""
    validated_df = forecast.withColumns(
        {
            "reason": lit("missing_value"),
            "column_name": first_null_column(FORECAST_COLUMNS),
        }
    )
    return validated_df.filter("column_name IS NOT NULL")

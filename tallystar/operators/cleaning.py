"""Row-level cleaning transformations and date format validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from tallystar.functions.dates import matches_date_format, parse_month_first_date
from tallystar.functions.numbers import LINE_AMOUNT_TYPE, total
from tallystar.functions.rows import evaluate_once
from tallystar.functions.text import literal, quoted, trim_whitespace


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def trim_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from ``columns`` (all string columns by default)."""
    columns = text_columns(df) if columns is None else columns
    return df.withColumns({column: trim_whitespace(column) for column in columns})


def parse_dates(df: DataFrame, column: str) -> DataFrame:
    """Parse trimmed M/D/YYYY strings as dates. Invalid values become null."""
    return df.withColumn(column, evaluate_once(parse_month_first_date(column)))


def derive_amount(
    df: DataFrame,
    quantity_column: str = "quantity",
    price_column: str = "net_price",
    output_column: str = "sales_amount",
) -> DataFrame:
    """Add a column with the exact product of quantity and price."""
    return df.withColumn(
        output_column,
        expr(
            f"CAST({quoted(quantity_column)} * {quoted(price_column)} AS {LINE_AMOUNT_TYPE})"
        ),
    )


def fill_by_context(
    df: DataFrame,
    columns: Iterable[str],
    key_column: str,
    fill_values: Mapping[str, str],
) -> DataFrame:
    """Fill nulls in ``columns`` with the ``fill_values`` entry for the row's ``key_column`` value."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}"
        for key, value in fill_values.items()
    )
    fill_expr = expr(f"CASE {quoted(key_column)} {when_clauses} END")
    return df.withColumns({column: coalesce(column, fill_expr) for column in columns})


def check_month_first(df: DataFrame, column: str) -> DataFrame:
    """Return one row with counts of null, malformed, day-first, invalid and parsed date strings.

    Day-first and month-first files are indistinguishable if no day exceeds 12, so the maximum second
    component is also reported: a value above 12 confirms month-first order. Each distinct string is
    validated only once.
    """
    value_counts = df.groupBy(col(column).alias("text")).agg(count("*").alias("lines"))
    matches_format = matches_date_format("text")
    parsed_dates = trim_text(value_counts).withColumns(
        {
            "shaped": matches_format,
            "first_number": when(matches_format, expr("int(split_part(text, '/', 1))")),
            "second_number": when(
                matches_format, expr("int(split_part(text, '/', 2))")
            ),
            "day": parse_month_first_date("text"),
        }
    )
    return parsed_dates.agg(
        total("lines").alias("order_lines"),
        total("IF(text IS NULL, lines, 0)").alias("null_dates"),
        total("IF(NOT shaped, lines, 0)").alias("misshaped"),
        total("IF(first_number > 12, lines, 0)").alias("day_first"),
        total("IF(first_number <= 12 AND day IS NULL, lines, 0)").alias("impossible"),
        total("IF(day IS NOT NULL, lines, 0)").alias("parsed"),
        F.max("first_number").alias("max_first"),
        F.max("second_number").alias("max_second"),
    ).selectExpr("*", "day_first = 0 AS month_first")

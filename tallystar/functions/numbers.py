"""Money and ratio expressions. Amounts use decimal types so totals never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

LINE_AMOUNT_TYPE = "decimal(28,4)"
TOTAL_AMOUNT_TYPE = "decimal(38,4)"


def total(expression: str) -> Column:
    """Sum a SQL expression, returning 0 for empty or all-null input."""
    return expr(f"coalesce(sum({expression}), 0)")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is null or 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide like :func:`ratio`, rounding half to even at ``places`` decimal places.

    Rounding uses the remainder because dividing first loses the precision needed to detect exact ties.
    """
    scale = 10**places
    dividend = f"(abs(CAST({numerator} AS {TOTAL_AMOUNT_TYPE})) * {scale})"
    divisor = f"nullif(abs(CAST({denominator} AS {TOTAL_AMOUNT_TYPE})), 0)"
    remainder = f"({dividend} % {divisor})"
    quotient = f"(({dividend} - {remainder}) / {divisor})"
    round_up = f"2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1)"
    sign = f"IF((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return expr(f"double({sign} * ({quotient} + int({round_up}))) / {scale}")


def percent(numerator: str, denominator: str, places: int = 1) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half to even."""
    return rounded_ratio(f"100 * ({numerator})", denominator, places)

"""Customer classification, fill values for missing attributes, and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from tallystar.functions.text import classify_by_pattern

# Customer types and the business code pattern: CS (case-insensitive) followed by digits.
BUSINESS = "Business Account"
INDIVIDUAL = "Individual"
UNCLASSIFIED = "Unclassified"
BUSINESS_CODE_PATTERN = r"\A[Cc][Ss][0-9]+\z"

# Fill values for missing personal attributes, by customer type.
FILL_VALUES_BY_TYPE = {BUSINESS: "Not Applicable", INDIVIDUAL: "Unknown"}


def customer_type(code_col: str = "customer_code") -> Column:
    """Derive the customer type from a trimmed customer code. Null codes are unclassified."""
    classified = classify_by_pattern(
        code_col, BUSINESS_CODE_PATTERN, BUSINESS, INDIVIDUAL
    )
    return coalesce(classified, lit(UNCLASSIFIED))


def display_label(
    name_col: str, code_col: str, type_col: str, is_duplicate_name: str
) -> Column:
    """Build a chart label, including the customer code for businesses and for null or duplicate names."""
    return expr(
        f"""CASE WHEN {type_col} = '{BUSINESS}' THEN concat('Business ', {code_col})
                 WHEN {name_col} IS NULL THEN concat('Unknown ', {code_col})
                 WHEN {is_duplicate_name} THEN concat({name_col}, ' (', {code_col}, ')')
                 ELSE {name_col} END"""
    )

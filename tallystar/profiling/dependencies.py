"""Profile functional dependencies to determine which dimension each column belongs in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import dependencies
from tallystar.operators.cleaning import trim_text
from tallystar.plans.model import CUSTOMER_DETAILS, GEOGRAPHY_COLUMNS, PRODUCT_DETAILS
from tallystar.sources.extracts import sales_extract

# Functional dependencies assumed by the star schema: rule name -> (key, dependent columns).
MODEL_RULES = {
    "city_state": ("city", ("state_province",)),
    "country_continent": ("country_region", ("continent",)),
    "code_customer": ("customer_code", ("customer_key",)),
    "customer_place": ("customer_key", GEOGRAPHY_COLUMNS),
    "customer_details": ("customer_key", CUSTOMER_DETAILS),
    "product_details": ("product_key", PRODUCT_DETAILS),
}

CANDIDATE_KEYS = (
    "product_key",
    "subcategory",
    "customer_key",
    "city",
    "country_region",
)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple values where the model expects one, such as a city in two states."""
    return dependencies.dependency_violations(
        trim_text(sales_extract(spark, data_dir)), MODEL_RULES
    )


def dependency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the functional dependency strength from each candidate key to every other column."""
    sales = trim_text(sales_extract(spark, data_dir).drop("record_no"))
    return dependencies.dependency_strength(sales, CANDIDATE_KEYS)

"""Profile customers with missing names. Several independent signals indicate they are business accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct, expr

from tallystar.functions.customers import BUSINESS, INDIVIDUAL, customer_type
from tallystar.operators import profiling
from tallystar.operators.cleaning import derive_amount, trim_text
from tallystar.operators.grouping import get_first_values
from tallystar.operators.ranking import top_k
from tallystar.plans.lines import valid_lines
from tallystar.plans.model import CUSTOMER_DETAILS
from tallystar.sources.extracts import sales_extract

_HAS_NAME = "customer_name IS NOT NULL AS has_name"


def named_segments(sales: DataFrame) -> DataFrame:
    """Summarize customers, records and revenue for raw rows with and without a customer name."""
    lines = derive_amount(sales).selectExpr(_HAS_NAME, "customer_key", "sales_amount")
    summary = profiling.summarize_segments(
        lines, "has_name", "customer_key", "sales_amount"
    )
    return summary.withColumnsRenamed(
        {
            "entities": "customers",
            "entities_pct": "customers_pct",
            "revenue_per_entity": "revenue_per_customer",
        }
    )


def customer_null_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile whether personal attributes are null sporadically or across all of a customer's rows."""
    attribute_columns = ("customer_name", "education", "occupation")
    null_patterns = profiling.profile_null_patterns(
        sales_extract(spark, data_dir), "customer_key", attribute_columns
    )
    return null_patterns.withColumnRenamed("entities", "customers")


def named_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare named and unnamed customers by customer count, records, revenue and revenue per customer."""
    return named_segments(sales_extract(spark, data_dir))


def customer_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with the first non-null raw value of each attribute."""
    sales = sales_extract(spark, data_dir)
    return get_first_values(
        sales, "customer_key", CUSTOMER_DETAILS, "record_no"
    ).selectExpr(
        "customer_key", *CUSTOMER_DETAILS, _HAS_NAME, "row_count AS order_lines"
    )


def customer_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key ranges of named and unnamed customers, counting keys within the other segment's range."""
    customers = (
        sales_extract(spark, data_dir)
        .dropna(subset=["customer_key"])
        .groupBy("customer_key")
        .agg(expr("count(customer_name) > 0 AS has_name"))
    )
    other_range = profiling.compute_key_ranges(
        customers, ["has_name"], "customer_key"
    ).selectExpr(
        "NOT has_name AS has_name", "min_key AS other_min", "max_key AS other_max"
    )
    # Safe to broadcast: grouping by a boolean yields at most two rows.
    return (
        customers.join(broadcast(other_range), "has_name", "left")
        .groupBy("has_name")
        .agg(
            count("*").alias("customers"),
            F.min("customer_key").alias("min_key"),
            F.max("customer_key").alias("max_key"),
            expr(
                "count_if(customer_key BETWEEN other_min AND other_max) AS keys_in_other_range"
            ),
        )
    )


def customer_code_samples(
    spark: SparkSession, data_dir: str, size: int = 8
) -> DataFrame:
    """Return raw codes of the named and unnamed customers with the lowest keys, for format comparison."""
    customers = _get_codes_and_name_flags(sales_extract(spark, data_dir))
    samples = top_k(customers, ["customer_key"], size, "sample_no", per=["has_name"])
    return samples.select("has_name", "sample_no", "customer_key", "customer_code")


def classification_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether code format, missing name and key range identify the same business accounts."""
    return crosscheck_types(sales_extract(spark, data_dir))


def crosscheck_types(sales: DataFrame) -> DataFrame:
    """Compute customer counts and key ranges by customer type and name presence over all raw rows."""
    customers = trim_text(_get_codes_and_name_flags(sales))
    classified = customers.withColumn("customer_type", customer_type())
    key_ranges = profiling.compute_key_ranges(
        classified, ["customer_type", "has_name"], "customer_key"
    )
    # The collected list holds at most six groups: three types, each with or without a name.
    with_peers = key_ranges.selectExpr("collect_list(struct(*)) AS peers").selectExpr(
        "inline(peers)", "peers"
    )
    return with_peers.selectExpr(
        "customer_type",
        "has_name",
        "entities AS customers",
        "min_key",
        "max_key",
        f"customer_type = IF(has_name, '{INDIVIDUAL}', '{BUSINESS}') AS agrees",
        """exists(peers, peer -> peer.customer_type != customer_type
                  AND peer.min_key <= max_key AND min_key <= peer.max_key) AS ranges_overlap""",
    )


def customers_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and valid lines per customer type, classifying each line by its own code."""
    return (
        valid_lines(sales_extract(spark, data_dir))
        .groupBy("customer_type")
        .agg(
            count_distinct("customer_key").alias("customers"),
            count("*").alias("order_lines"),
        )
    )


def _get_codes_and_name_flags(sales: DataFrame) -> DataFrame:
    first_values = get_first_values(
        sales, "customer_key", ["customer_code", "customer_name"], "record_no"
    )
    return first_values.selectExpr("customer_key", "customer_code", _HAS_NAME)

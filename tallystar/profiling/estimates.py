"""Approximate profiling for extracts that are too large to profile exactly on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    year,
)

from tallystar.operators.sketches import (
    SKETCH_BITS,
    approx_cardinality,
    approx_percentiles,
)
from tallystar.plans.lines import valid_lines
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import publish_tables


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog customer sketch (about 16 KB) per month and country."""
    return lines.groupBy(
        trunc("order_date", "month").alias("month"), "country_region"
    ).agg(
        count("*").alias("order_lines"),
        hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
    )


def estimate_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Return line counts and estimated distinct customers per year and country, with all subtotals."""
    return (
        sketches.withColumn("year", year("month"))
        .cube("year", "country_region")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column in the sales extract."""
    return approx_cardinality(sales_extract(spark, data_dir).drop("record_no"))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches and use them to estimate distinct customers for every subtotal.

    Exact distinct counts are non-additive, so each subtotal would have to be recomputed from the order lines.
    """
    sketches = {
        "customer_sketches": customer_sketches(
            valid_lines(sales_extract(spark, data_dir))
        )
    }
    return estimate_customers_from_sketches(
        publish_tables(spark, sketches, location)["customer_sketches"]
    )


def approx_line_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate line amount percentiles for business accounts and for individuals."""
    lines = valid_lines(sales_extract(spark, data_dir))
    quantiles = approx_percentiles(lines, "customer_type", "sales_amount", percentiles)
    return quantiles.withColumnsRenamed(
        {"row_count": "order_lines", "sales_amount": "amount"}
    )

"""Identity resolution for customer keys that share a code and likely represent the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tallystar.functions.numbers import sum_columns
from tallystar.operators.cleaning import trim_text
from tallystar.operators.components import connected_components
from tallystar.operators.joins import lookup
from tallystar.sources.extracts import sales_extract
from tallystar.workspace import stage


def resolve_identities(sales: DataFrame) -> DataFrame:
    """Assign each customer key to a group of keys linked by shared codes, directly or transitively.

    Keys sharing a code are linked to its minimum key rather than pairwise, so edges never
    outnumber key-code pairs. Only keys with an edge are included in the connected components search.
    """
    customer_codes = trim_text(
        sales.select("customer_key", "customer_code").dropna(subset=["customer_key"])
    )
    key_code_pairs = stage(
        customer_codes.groupBy("customer_key", "customer_code").count(), "holdings"
    )
    shared_codes = (
        key_code_pairs.filter("customer_code != ''")
        .groupBy("customer_code")
        .agg(F.min("customer_key").alias("owner"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    with_owner = lookup(key_code_pairs, shared_codes.drop("holders"), ["customer_code"])
    components = connected_components(
        with_owner.dropna(subset=["owner"]), "customer_key", "owner"
    )

    # Count each code only at its minimum key to avoid double counting within a group.
    key_metrics = with_owner.groupBy("customer_key").agg(
        lit(1).cast("bigint").alias("group_size"),
        expr(
            "count_if(customer_code != '' AND (owner IS NULL OR owner = customer_key)) AS group_codes"
        ),
        F.sum("count").alias("group_lines"),
    )
    with_root = key_metrics.join(
        components.withColumnRenamed("node", "customer_key"), "customer_key", "left"
    )
    members = stage(
        with_root.withColumn("group_key", coalesce("root", "customer_key")), "members"
    )
    measures = ("group_size", "group_codes", "group_lines")
    group_totals = members.groupBy("group_key").agg(*sum_columns(*measures))
    resolved = lookup(
        members.select("customer_key", "group_key"), group_totals, ["group_key"]
    )
    return resolved.select("customer_key", "group_key", *measures)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer keys that violate the one-key-per-code constraint."""
    return resolve_identities(sales_extract(spark, data_dir))

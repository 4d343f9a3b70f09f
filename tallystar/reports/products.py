"""Product reports: top sellers, sales shares and colours parsed from product names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, explode, expr, lit, sequence

from tallystar.functions.numbers import ratio, sum_columns
from tallystar.operators.cleaning import trim_text
from tallystar.operators.joins import lookup
from tallystar.operators.ranking import top_k, with_total
from tallystar.plans.mart import ADDITIVE_MEASURES, Mart
from tallystar.plans.measures import evaluate_measures, with_sales_share
from tallystar.plans.slicers import Slicer
from tallystar.workspace import checkpoint, stage


def compute_product_shares(mart: Mart, group_cols: Sequence[str]) -> DataFrame:
    """Compute each product's sales and its share of total sales within each ``group_cols`` group."""
    keys = [*group_cols, "product_key", "category"]
    return with_sales_share(mart.sales_by(keys).select(*keys, "sales"), keys)


def best_products(mart: Mart, slicer: Slicer, size: int = 10) -> DataFrame:
    """Return the top-selling products per slicer selection, with their share of the selection's total sales."""
    summary = mart.summarise(
        ["product_key", "product_name", *slicer.attributes], slicer.common_filters
    )
    shares_df = evaluate_measures(
        summary, ["sales", "sales_share"], ["product_key"], slicer
    )
    top_df = top_k(
        shares_df, [desc("sales"), "product_key"], size, "sales_rank", per=slicer.keys
    )
    return summary.describe(stage(top_df, "best"), ["product_name"]).select(
        *slicer.keys,
        "sales_rank",
        "product_key",
        "product_name",
        "sales",
        "sales_share",
    )


def split_colour(products_df: DataFrame, colour_words_df: DataFrame) -> DataFrame:
    """Split each distinct row's ``product_name`` into a ``family`` prefix and a ``colour`` suffix.

    The longest listed colour preceded by a space is used, so Sky Blue takes precedence over Blue and
    InfraRed does not match Red. Suffixes are looked up to the maximum word count in the colour list.
    """
    colours_df = trim_text(colour_words_df).filter("colour != ''").distinct()
    max_words = colours_df.selectExpr(
        "coalesce(max(size(split(colour, ' '))), 1)"
    ).scalar()
    suffixes_df = products_df.select(
        "*", explode(sequence(lit(1), max_words)).alias("words")
    ).selectExpr(
        *products_df.columns,
        "nullif(substring_index(product_name, ' ', -words), product_name) AS ending",
    )
    matched_df = lookup(
        suffixes_df, colours_df.selectExpr("colour AS ending", "colour"), ["ending"]
    )
    longest_match_df = matched_df.groupBy(*products_df.columns).agg(
        expr("max_by(colour, length(colour)) AS colour")
    )
    family_expr = (
        "left(product_name, length(product_name) - coalesce(length(colour) + 1, 0))"
    )
    return longest_match_df.withColumn("family", expr(family_expr))


def aggregate_by_colour(mart: Mart, colour_words_df: DataFrame) -> DataFrame:
    """Aggregate products, lines, units and sales by parsed colour, which is null for unmatched names."""
    products_df = split_colour(
        mart.sales_by(["product_key", "product_name"]), colour_words_df
    )
    return products_df.groupBy("colour").agg(
        count("*").alias("products"), *sum_columns(*ADDITIVE_MEASURES[::-1])
    )


def get_top_product_families(
    mart: Mart, colour_words_df: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top-selling product families, aggregated across colour variants."""
    products_df = split_colour(
        mart.sales_by(["product_key", "product_name"]), colour_words_df
    )
    families_df = checkpoint(
        products_df.groupBy("family").agg(
            count("*").alias("products"), *sum_columns("sales")
        )
    )
    top_df = top_k(
        with_total(families_df, "sales", "all_sales"),
        [desc("sales"), "family"],
        size,
        "sales_rank",
    )
    return top_df.select(
        "sales_rank",
        *families_df.columns,
        ratio("sales", "all_sales").alias("sales_share"),
    )

"""Customer reports covering demographics, purchase patterns and sales concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, desc, expr

from tallystar.functions.customers import BUSINESS, INDIVIDUAL
from tallystar.functions.numbers import ratio, sum_columns, total
from tallystar.functions.rows import explode_rows
from tallystar.operators.frames import union_all
from tallystar.operators.numbering import with_running_totals
from tallystar.operators.ranking import top_k, with_total
from tallystar.plans.mart import ADDITIVE_MEASURES, Mart
from tallystar.plans.measures import evaluate_measures
from tallystar.plans.slicers import Slicer
from tallystar.workspace import checkpoint


def quarter_matrix(
    mart: Mart, slicer: Slicer, size: int = 10, totals: Mart | None = None
) -> DataFrame:
    """Return top customers' sales per slicer selection by quarter and category; null in either marks a subtotal.

    ``totals`` is an optional pre-aggregated mart used to rank and label the customers.
    """
    filters = slicer.common_filters
    summary = (totals or mart).summarise(
        ["customer_key", "customer_label", *slicer.attributes], filters
    )
    customer_sales = evaluate_measures(summary, ["sales"], ["customer_key"], slicer)
    ranked = checkpoint(_get_top_customers(customer_sales, size, slicer.keys))
    customer_columns = [*slicer.keys, "customer_key", "customer_rank", "customer_label"]

    # Push the few top customer keys down as a filter to avoid product-level aggregation for all other customers.
    customer_filter = {
        "customer_key": sorted({row.customer_key for row in ranked.collect()})
    }
    top_customers = summary.describe(
        ranked, ["customer_label"], customer_filter
    ).select(*customer_columns)
    grain = list(
        dict.fromkeys(["customer_key", "quarter", "category", *slicer.attributes])
    )
    purchases = slicer.apply(mart.sales_by(grain, {**filters, **customer_filter})).drop(
        "customer_label"
    )
    grouping_sets = [
        [*customer_columns, *breakdown]
        for breakdown in ([], ["quarter"], ["category"], ["quarter", "category"])
    ]
    return (
        purchases.join(broadcast(top_customers), [*slicer.keys, "customer_key"])
        .groupingSets(grouping_sets, *customer_columns, "quarter", "category")
        .agg(*sum_columns("sales"))
    )


def compute_sales_concentration(mart: Mart, year: int, size: int = 10) -> DataFrame:
    """Compute the share of a year's sales for each customer type and for the top customers."""
    summary = mart.summarise(["customer_key", "customer_type"], {"year": [year]})
    customers = summary.sales_by(["customer_key", "customer_type"], {"year": [year]})
    top_customers = _get_top_customers(
        summary.sales_by(["customer_key"], {"year": [year]}), size
    )
    segments = {
        BUSINESS: f"customer_type = '{BUSINESS}'",
        INDIVIDUAL: f"customer_type = '{INDIVIDUAL}'",
        f"Top {size}": "customer_rank IS NOT NULL",
        "All": "customer_rank IS NULL",
    }
    sales_exprs = {
        name: f"coalesce(sum(IF({predicate}, sales, NULL)), 0)"
        for name, predicate in segments.items()
    }
    segment_rows = explode_rows(
        {
            "segment": f"'{name}'",
            "customers": f"count_if({predicate})",
            "sales": sales_exprs[name],
            "all_sales": sales_exprs["All"],
        }
        for name, predicate in segments.items()
    )
    totals = union_all([customers, top_customers]).select(segment_rows)
    return totals.withColumn("sales_share", ratio("sales", "all_sales")).drop(
        "all_sales"
    )


def compute_pareto_curve(mart: Mart, year: int) -> DataFrame:
    """Rank customers by a year's sales, with the running total and cumulative share of sales."""
    customers = mart.sales_by(["customer_key"], {"year": [year]}).select(
        "customer_key", "sales"
    )
    curve = with_running_totals(
        customers,
        [desc("sales"), "customer_key"],
        {"sales_rank": "1", "running_sales": "sales"},
    )
    return with_total(curve, "sales", "all_sales").select(
        "customer_key",
        "sales_rank",
        "sales",
        "running_sales",
        ratio("running_sales", "all_sales").alias("running_share"),
    )


def summarize_quarterly_sales(
    quarterly_sales: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute totals, active quarter count, peak quarter and the top two quarters' sales share per group."""
    quarter_totals = array(
        *(total(f"IF(quarter = {quarter}, sales, NULL)") for quarter in range(1, 5))
    )
    summary = quarterly_sales.groupBy(*group_keys).agg(
        *sum_columns(*ADDITIVE_MEASURES), quarter_totals.alias("quarters")
    )
    return summary.withColumns(
        {
            "active_quarters": expr("size(filter(quarters, amount -> amount > 0))"),
            "peak_quarter": expr("int(array_position(quarters, array_max(quarters)))"),
            "top_two_share": ratio(
                "sort_array(quarters)[2] + array_max(quarters)", "sales"
            ),
        }
    ).drop("quarters")


def compute_yearly_purchase_patterns(mart: Mart) -> DataFrame:
    """Measure how much of each customer's yearly spend falls in one or two quarters, a sign of restocking."""
    keys = ["customer_key", "year", "customer_type"]
    return summarize_quarterly_sales(mart.sales_by([*keys, "quarter"]), keys).drop(
        "units", "order_lines"
    )


def summarize_demographics(mart: Mart) -> DataFrame:
    """Summarize customers, lines, sales and share of total sales by customer type, education and occupation."""
    keys = ["customer_type", "education", "occupation"]
    segments = checkpoint(
        mart.sales_by([*keys, "customer_key"])
        .groupBy(*keys)
        .agg(count("*").alias("customers"), *sum_columns("order_lines", "sales"))
    )
    shares = with_total(segments, "sales", "all_sales").withColumn(
        "sales_share", ratio("sales", "all_sales")
    )
    return shares.drop("all_sales")


def _get_top_customers(
    customers: DataFrame, size: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    return top_k(
        customers, [desc("sales"), "customer_key"], size, "customer_rank", partition_by
    )

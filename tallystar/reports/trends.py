"""Sales trends and year-on-year comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallystar.functions.dates import calendar_attributes
from tallystar.functions.numbers import TOTAL_AMOUNT_TYPE, sum_columns, total
from tallystar.operators.joins import merge_aggregates
from tallystar.plans.mart import ADDITIVE_MEASURES, Mart
from tallystar.plans.measures import PRIOR_YEAR_MEASURES, evaluate_measures
from tallystar.plans.slicers import Slicer


def build_measures_cube(mart: Mart, group_cols: Sequence[str]) -> DataFrame:
    """Build a cube of sales, units, lines and distinct customers over ``group_cols``. Null keys mark totals."""
    customer_sales_df = mart.sales_by([*group_cols, "customer_key"])
    return customer_sales_df.cube(*group_cols).agg(
        *sum_columns(*ADDITIVE_MEASURES),
        count_distinct("customer_key").alias("customers"),
    )


def compute_year_on_year(mart: Mart, group_cols: Sequence[str]) -> DataFrame:
    """Compare sales with the same period of the prior year, including new and lapsed groups."""
    return evaluate_measures(mart, ["sales", *PRIOR_YEAR_MEASURES], group_cols)


def build_price_volume_bridge(
    mart: Mart, group_cols: Sequence[str], year: int
) -> DataFrame:
    """Decompose the year-on-year sales change into new products, lost products, volume and price.

    For products sold in both years, the volume effect is the change in units at the prior-year average
    price, truncated to four decimals. The price effect is the residual, so the four components always
    sum to ``yoy`` exactly.
    """
    yearly_df = mart.sales_by(
        [*group_cols, "product_key", "year"], {"year": [year - 1, year]}
    )
    products_df = yearly_df.groupBy(*group_cols, "product_key").agg(
        *(
            F.expr(
                f"sum(IF(year = {sales_year:d}, {measure}, NULL)) AS {measure}{suffix}"
            )
            for measure in ("sales", "units")
            for sales_year, suffix in ((year, ""), (year - 1, "_py"))
        )
    )
    numerator = "sales_py * (units - units_py)"
    volume_expr = f"CAST(({numerator} - {numerator} % (units_py * 0.0001)) / units_py AS {TOTAL_AMOUNT_TYPE})"
    measure_exprs = {
        "sales_py": "sales_py",
        "new_products": "IF(sales_py IS NULL, sales, NULL)",
        "lost_products": "IF(sales IS NULL, -sales_py, NULL)",
        "volume_effect": volume_expr,
        "price_effect": f"sales - sales_py - {volume_expr}",
        "sales": "sales",
    }
    bridge_df = products_df.groupBy(*group_cols).agg(
        *(total(expr).alias(name) for name, expr in measure_exprs.items())
    )
    return bridge_df.selectExpr("*", "sales - sales_py AS yoy")


def compare_daily_to_prior_year(mart: Mart, group_col: str) -> DataFrame:
    """Compare sales per ``group_col`` value on every calendar day with the same date in the prior year."""
    keys = [group_col, "calendar_date"]
    summary = mart.summarise(keys)
    date_spine_df = _explode_years(
        summary.sales_by([group_col]).select(group_col), summary.years
    ).selectExpr(
        group_col,
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date",
    )
    return merge_aggregates(
        [evaluate_measures(summary, ["sales", "sales_py", "yoy"], keys), date_spine_df],
        keys,
    )


def monthly_series(mart: Mart, slicer: Slicer) -> DataFrame:
    """Return monthly sales per slicer selection, including months with no sales.

    The year slicer is ignored because the chart compares years.
    """
    slicer = slicer.without("year")
    month_keys = ["year", "month_number"]
    summary = mart.summarise([*month_keys, *slicer.attributes])
    sales_df = evaluate_measures(summary, ["sales"], month_keys, slicer)
    month_spine_df = _explode_years(
        slicer.settings(sales_df.sparkSession), summary.years
    ).selectExpr("*", "explode(sequence(1, 12)) AS month_number")
    series_df = merge_aggregates(
        [sales_df, month_spine_df], [*slicer.keys, *month_keys]
    )
    return (
        series_df.withColumn("first_day", F.expr("make_date(year, month_number, 1)"))
        .withColumns(calendar_attributes("first_day", ["month_name"]))
        .select(*slicer.keys, *month_keys, "month_name", "sales")
    )


def _explode_years(df: DataFrame, years: range) -> DataFrame:
    year_literals = ", ".join(map(str, years))
    return df.selectExpr(
        "*", f"explode(CAST(array({year_literals}) AS array<int>)) AS year"
    )

"""Tests for the year extraction and fact table diff used to compare two star schemas."""

from pyspark.sql.functions import explode, expr

from tallystar.functions.dates import extract_year
from tallystar.loading.comparison import _diff_table
from tests.samples import make_df


def test_diff_reports_changed_amounts_without_sort_aggregate(shop_star, capsys):
    old_tables = shop_star.tables | {
        "fact_sales": shop_star.tables["fact_sales"].filter("sales_key = 1")
    }
    fact_df = old_tables["fact_sales"]
    changed_df = fact_df.withColumn(
        "sales_amount", explode(expr("CAST(array(-1, NULL) AS array<decimal(28,4)>)"))
    )
    diff_df = _diff_table(
        old_tables, old_tables | {"fact_sales": changed_df}, "fact_sales"
    )
    actual_df = diff_df.select(
        "added", "removed", "changed", "old_row.sales_amount", "new_row.sales_amount"
    )
    assert actual_df.collect() == [(1, 0, 1, fact_df.first().sales_amount, None)]
    assert diff_df.first().new_row.quantity == fact_df.first().quantity
    diff_df.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_extract_year_requires_four_ascii_digits(spark):
    expected = {"1/1/2009": 2009, "/0999": 999, "1/1/0000": 0, "é/2008 ": 2008}
    expected |= dict.fromkeys(
        [
            "/+200",
            "/-200",
            "/ 200",
            "/200 ",
            "/20.0",
            "/1e30",
            "/２００９",
            "/200",
            "12009",
            "",
            None,
        ]
    )
    df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", extract_year("text")).collect()) == expected

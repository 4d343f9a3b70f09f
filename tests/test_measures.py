"""Tests for measures and their validation, using the sample shop's extracts and published star schema."""

from datetime import date

import pytest

from tallystar.loading.publication import PublishedStar
from tallystar.plans.mart import ExtractMart, StarMart
from tallystar.plans.measures import FORECAST_MEASURES, MEASURES, evaluate_measures
from tallystar.plans.slicers import Selection, slice_tables
from tallystar.reports import dashboard, products, trends
from tallystar.sources.extracts import forecast_extract, sales_extract
from tests.helpers import assert_tables_equal, physical_plan, rows
from tests.samples import (
    SHOP_FORECAST,
    SHOP_SALES,
    make_df,
    line,
    with_record_numbers,
    make_forecast_row,
)


@pytest.fixture
def extracts(spark, shop_dir):
    return ExtractMart(
        sales_extract(spark, shop_dir), forecast_extract(spark, shop_dir)
    )


@pytest.fixture(params=["extracts", "star"])
def mart(request, extracts, shop_star):
    return extracts if request.param == "extracts" else StarMart(shop_star.tables)


def test_evaluates_all_measures_for_single_year(mart):
    assert rows(evaluate_measures(mart, slicer=Selection({"year": [2009]}))) == [
        (360, 8, 6, 4, 300, 60, 0.2, 1, 320, 40, 0.125)
    ]


def test_ratios_are_null_unless_single_year_is_in_scope(mart):
    assert rows(evaluate_measures(mart)) == [
        (660, 13, 9, 6, 300, 360, None, 1, 320, 340, None)
    ]
    with_unknown_years = Selection({"year": [2009, 2010, None], "brand": []})
    assert rows(
        evaluate_measures(
            mart, ["yoy_ratio", "variance_ratio"], slicer=with_unknown_years
        )
    ) == [(0.2, 0.125)]


def test_forecast_is_null_below_its_grain(mart):
    measures = ["sales", *FORECAST_MEASURES]
    assert rows(
        evaluate_measures(
            mart, measures, slicer=Selection({"state_province": ["Ohio"]})
        )
    ) == [(300, None, None, None)]
    assert rows(
        evaluate_measures(mart, measures, ["category"], Selection({"year": [2009]}))
    ) == [
        ("Appliances", 240, None, None, None),
        ("Phones", 120, None, None, None),
    ]


def test_keeps_groups_with_only_sales_or_only_forecast(mart):
    bolt_slicer = Selection({"year": [2009], "brand": ["Bolt"]})
    assert rows(
        evaluate_measures(mart, ["sales", "variance"], ["continent"], bolt_slicer)
    ) == [
        ("Europe", 120, None),
        ("North America", None, -50),
    ]


def test_country_without_sales_keeps_forecast_in_every_grouping(spark):
    forecast_df = make_df(
        spark,
        [*SHOP_FORECAST, make_forecast_row(2009, "Peru", "Acme", "5")],
        "forecast_extract",
    )
    mart = ExtractMart(make_df(spark, SHOP_SALES), forecast_df).summarise(
        ["continent", "brand"]
    )
    for grain in (["country_region"], ["brand"], ["continent", "year"]):
        assert (
            sum(
                row[-1]
                for row in rows(
                    evaluate_measures(mart, ["forecast"], grain).dropna(
                        subset="forecast"
                    )
                )
            )
            == 325
        )
    by_continent = evaluate_measures(mart, ["forecast", "sales_share"], ["continent"])
    assert rows(by_continent) == [
        (None, 5, None),
        ("Europe", 170, 1),
        ("North America", 150, 1),
    ]


def test_prior_year_sales_include_leap_day_at_month_grain_but_not_day_grain(mart):
    february = Selection({"year": [2009], "month_name": ["February"]})
    assert rows(
        evaluate_measures(mart, ["sales", "sales_py"], ["month_year"], february)
    ) == [("Feb 2009", 120, 100)]
    assert rows(
        evaluate_measures(mart, ["sales", "sales_py"], ["calendar_date"], february)
    ) == [(date(2009, 2, 28), 120, None)]


def test_top_products_break_ties_by_key_and_compute_share_before_limit(mart):
    top_products_df = products.best_products(mart, Selection({"year": [2009]}), size=2)
    assert rows(top_products_df.select("sales_rank", "product_key", "sales_share")) == [
        (1, 1, 1 / 3),
        (2, 2, 1 / 3),
    ]


def test_star_measures_match_extracts_without_broadcast_joins(
    extracts, shop_star, shuffling_spark
):
    star_mart = StarMart(PublishedStar(shuffling_spark, shop_star.folders).tables)
    grain = ["year_quarter", "customer_label", "subcategory"]
    query = (MEASURES, grain, Selection({"continent": ["North America"]}))
    assert_tables_equal(
        evaluate_measures(star_mart, *query).toArrow(),
        evaluate_measures(extracts, *query).toArrow(),
    )


def test_dashboard_matches_between_extracts_and_star(
    spark, extracts, shop_star, tmp_path
):
    slicer = Selection({"year": [2009]})
    from_extracts = dashboard.refresh_dashboard(spark, extracts, slicer, str(tmp_path))
    from_star = dashboard.refresh_dashboard(
        spark, StarMart(shop_star.tables), slicer, str(tmp_path)
    )
    assert from_extracts["kpi"].columns == list(MEASURES)
    assert {name: rows(df) for name, df in from_extracts.items()} == {
        name: rows(df) for name, df in from_star.items()
    }


def test_filters_propagate_only_from_parent_to_child_tables(shop_star):
    def count_filtered_rows(**filters):
        filtered = slice_tables(shop_star.tables, filters)
        return [
            filtered[name].count()
            for name in ("fact_sales", "fact_forecast", "dim_product", "dim_country")
        ]

    assert count_filtered_rows(brand=["Bolt"], year=[2009]) == [3, 1, 1, 2]
    assert count_filtered_rows(state_province=["Ohio"]) == [3, 3, 3, 2]


def test_year_filter_is_pushed_down_to_fact_scan(spark, shop_star):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    mart = StarMart(PublishedStar(session, shop_star.folders).tables)
    plan = physical_plan(
        evaluate_measures(mart, ["units"], slicer=Selection({"year": [2009]}))
    )
    assert "GreaterThanOrEqual(order_date,2009-01-01)" in plan
    assert "ReadSchema: struct<order_date:date,quantity:int>" in plan


def test_bridge_separates_volume_and_price_effects(spark):
    sales = [
        line("1/1/2008", product=1, units=2, price="10"),
        line("1/1/2009", product=1, units=3, price="12"),
        line("1/1/2008", product=2, price="5"),
        line("1/1/2009", product=3, price="7"),
    ]
    mart = ExtractMart(make_df(spark, with_record_numbers(sales)))
    assert rows(trends.build_price_volume_bridge(mart, [], 2009)) == [
        (25, 7, -5, 10, 6, 43, 18)
    ]


def test_rejects_unknown_measures_and_columns(mart):
    with pytest.raises(ValueError, match="profit"):
        evaluate_measures(mart, ["profit"])
    with pytest.raises(ValueError, match="color"):
        evaluate_measures(mart, ["sales"], ["color"])
    with pytest.raises(ValueError, match="city"):
        mart.forecast_by(["city"])


def test_summary_rejects_queries_outside_its_grain_or_filters(mart):
    summary = mart.summarise(["quarter"], {"year": [2009]})
    assert rows(summary.sales_by(["year"], {"year": [2009]})) == [(2009, 360, 8, 6)]
    with pytest.raises(ValueError, match="too coarse"):
        summary.sales_by(["month_number"], {"year": [2009]})
    with pytest.raises(ValueError, match="only the lines within"):
        summary.sales_by(["year"])

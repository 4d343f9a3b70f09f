"""Tests for building, validating, refreshing and incrementally loading the published star schema."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallystar.errors import DataQualityError
from tallystar.loading import evidence, full_load
from tallystar.loading.cleaning import clean_sales, rejected_lines
from tallystar.loading.comparison import compare_stars
from tallystar.loading.csv_export import read_star_csv
from tallystar.loading.incremental import merge_lines
from tallystar.loading.publication import PublishedStar
from tallystar.loading.sql_access import star_adhoc_sql
from tallystar.loading.strict_load import LoadRejectedError, load_strict
from tallystar.plans import audit
from tallystar.plans.dimensions import collect_members
from tallystar.plans.facts import lookup_geography_keys
from tallystar.plans.lines import invalid_lines, valid_lines
from tallystar.plans.model import FORECAST_GRAIN, TABLES
from tallystar.reports.jobs import published_measures
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import Releases, read_published
from tests.helpers import rows
from tests.samples import (
    SHOP_FORECAST,
    SHOP_SALES,
    make_df,
    line,
    with_record_numbers,
    make_forecast_row,
    write_inputs,
)


@pytest.fixture
def location(shop_star, shop_location, tmp_path):
    """Return the path to a per-test copy of the sample shop's published star schema."""
    return str(shutil.copytree(shop_location, tmp_path / "star"))


@pytest.fixture(scope="module")
def members(spark):
    member_types = ["years", "products", "customers", "places"]
    return collect_members(
        valid_lines(make_df(spark, SHOP_SALES)), member_types, with_amounts=True
    )


def local(uri):
    return Path(urlparse(uri).path)


def test_builds_expected_dimension_tables(shop_star):
    tables = shop_star.tables
    assert rows(
        tables["dim_geography"].select("geography_key", "city", "state_province")
    ) == [
        (1, "Saarbrücken", "Saar"),
        (2, "Saarlouis", "Saar"),
        (3, "Columbus", "Georgia"),
        (4, "Columbus", "Ohio"),
    ]
    assert rows(
        tables["dim_customer"].select(
            "customer_key", "customer_name", "customer_label", "education"
        )
    ) == [
        (10, "Lee, Sam", "Lee, Sam (11010)", "Bachelors"),
        (11, "Lee, Sam", "Lee, Sam (11011)", "Unknown"),
        (12, "", "Unknown 11012", "Unknown"),
        (13, "Ito, Ren", "Ito, Ren", "Graduate"),
        (900, "", "Business CS1", "Not Applicable"),
        (901, "", "Business cs2", "Not Applicable"),
    ]
    (leap_day,) = rows(tables["dim_date"].filter("date_key = 20080229"))
    assert leap_day[1:9] == (
        date(2008, 2, 29),
        2008,
        1,
        "Q1",
        "2008-Q1",
        2,
        "February",
        "Feb",
    )
    assert leap_day[9:] == ("Feb 2008", 200802, "Friday", 5, False)
    assert tables["dim_date"].count() == 731


def test_builds_expected_fact_tables(shop_star):
    assert rows(shop_star.tables["fact_forecast"]) == [
        (1, 2009, "Germany", "Acme", 170),
        (2, 2009, "United States", "Acme", 100),
        (3, 2009, "United States", "Bolt", 50),
    ]
    keys_df = shop_star.tables["fact_sales"].select("sales_key", "geography_key")
    assert rows(keys_df) == list(enumerate([4, 4, 4, 3, 1, 2, 1, 1, 1], 1))


def test_parquet_csv_and_catalog_tables_are_consistent(spark, shop_star):
    (release_dir,) = shop_star.folders
    csv_tables = read_star_csv(spark, f"{release_dir}/csv")
    for name, table in TABLES.items():
        assert (
            dict(
                spark.read.parquet(f"{release_dir}/tables/{name}")
                .drop("record_no")
                .dtypes
            )
            == table.types
        )
        assert (
            rows(csv_tables[name])
            == rows(spark.table(f"shop.{name}"))
            == rows(shop_star.tables[name])
        )
    ddl = (local(release_dir) / "schema.sql").read_text()
    assert [
        ddl.count(keyword) for keyword in ("PRIMARY KEY", "UNIQUE", "FOREIGN KEY")
    ] == [9, 4, 10]


def test_every_row_is_either_clean_or_rejected_unchanged(
    spark, awkward_dir, tmp_path, caplog
):
    raw_df = sales_extract(spark, awkward_dir)
    rejected_lines(spark, awkward_dir, str(tmp_path))
    rejected_df = read_published(spark, str(tmp_path), "rejected_lines").select(
        *raw_df.columns
    )
    assert rows(rejected_df) == rows(
        raw_df.join(clean_sales(spark, awkward_dir), "record_no", "left_anti")
    )
    assert "on every row: False" in caplog.text


def test_corrupted_tables_fail_constraints_and_closing_checks(shop_star, members):
    star = dict(shop_star.tables)
    star["dim_date"] = star["dim_date"].filter("date_key != 20091231")
    star["dim_brand"] = star["dim_brand"].filter("brand = 'Acme'")
    star["dim_geography"] = star["dim_geography"].replace("Georgia", "Ohio")
    star["dim_product"] = (
        star["dim_product"].replace(2, 1, "product_key").replace("Phones", None)
    )
    star["dim_customer"] = (
        star["dim_customer"]
        .replace({"11011": "11010", "Business Account": "Other"})
        .replace(13, 12, "customer_key")
    )
    star["fact_sales"] = (
        star["fact_sales"]
        .filter("sales_key > 1")
        .replace(3, 2, "sales_key")
        .replace(3, 0, "quantity")
    )
    report = audit.build_constraint_report(star)
    assert rows(
        report.filter("NOT passed").select("table_name", "rule_name", "violations")
    ) == [
        ("dim_customer", "customer_type_accepted", 2),
        ("dim_customer", "primary_key", 1),
        ("dim_customer", "unique_key", 1),
        ("dim_geography", "unique_key", 1),
        ("dim_product", "category_required", 1),
        ("dim_product", "foreign_key_to_dim_brand", 1),
        ("dim_product", "primary_key", 1),
        ("fact_forecast", "foreign_key_to_dim_brand", 1),
        ("fact_sales", "foreign_key_to_dim_customer", 1),
        ("fact_sales", "foreign_key_to_dim_date", 3),
        ("fact_sales", "foreign_key_to_dim_product", 2),
        ("fact_sales", "primary_key", 1),
        ("fact_sales", "quantity_positive", 1),
    ]
    checks = audit.closing_checks(star, audit.compute_control_totals(members), report)
    assert rows(checks.select("passed")) == [(False,)] * 9


def test_geography_lookup_rejects_duplicate_or_missing_keys(spark, shop_star, members):
    geography_df = shop_star.tables["dim_geography"]
    for invalid_df in (
        geography_df.union(geography_df.limit(1)),
        geography_df.filter("geography_key > 1"),
    ):
        with pytest.raises(DataQualityError, match="geography lookup"):
            lookup_geography_keys(
                valid_lines(make_df(spark, SHOP_SALES)), members["places"], invalid_df
            )


@pytest.mark.parametrize(
    ("table", "kept", "failure"),
    [
        ("dim_product", "product_key > 1", "foreign_key_to_dim_product"),
        ("fact_sales", "sales_key > 1", "row_count"),
    ],
)
def test_invalid_build_is_not_published(
    spark, shop_dir, location, monkeypatch, table, kept, failure
):
    def build_with_missing_rows(sales_df, forecast_df, build_star=full_load.build_star):
        build = build_star(sales_df, forecast_df)
        build.tables[table] = build.tables[table].filter(kept)
        return build

    folders_before = PublishedStar.open(spark, location).folders
    monkeypatch.setattr(full_load, "build_star", build_with_missing_rows)
    with pytest.raises(DataQualityError, match=failure):
        full_load.load_extracts(spark, shop_dir, location)
    assert PublishedStar.open(spark, location).folders == folders_before


def test_full_refresh_replaces_previous_and_partial_output(spark, location, tmp_path):
    spark.range(3).write.parquet(
        f"{location}/0000000002-full-stopped/tables/fact_sales"
    )
    sales = with_record_numbers(
        [line(), line(), line(customer_key=14), line("13/1/2009")]
    )
    forecast = [*SHOP_FORECAST, make_forecast_row(2009, None, "Acme", "1")]
    data_dir = write_inputs(
        tmp_path / "input", sales_extract=sales, forecast_extract=forecast
    )

    manifest = full_load.star_full_refresh(spark.newSession(), data_dir, location)

    assert rows(manifest.filter("stored_bytes > 0").drop("stored_bytes")) == [
        ("dim_brand", 1, 1),
        ("dim_country", 1, 2),
        ("dim_customer", 2, 7),
        ("dim_date", 365, 14),
        ("dim_geography", 1, 5),
        ("dim_product", 1, 5),
        ("dim_year", 1, 1),
        ("fact_forecast", 1, 5),
        ("fact_sales", 3, 8),
    ]
    star = PublishedStar.open(spark, location)
    assert rows(star.manifest()) == rows(manifest)
    assert rows(star.report("rejected_lines").select("record_no", "reason")) == [
        (4, "day_first")
    ]
    assert rows(star.report("rejected_forecast").select("column_name")) == [
        ("country_region",)
    ]
    assert rows(star.report("forecast_orphans").select("forecast_amount")) == [
        (50,),
        (170,),
    ]
    assert rows(star.report("shared_customer_codes")) == [("11010", 2, 10)]


def test_audit_reports_shared_customer_codes_as_only_violation(spark, awkward_dir):
    report = full_load.star_constraint_audit(spark, awkward_dir)
    assert report.count() == 47 + 4 + 13 + 10
    assert rows(
        report.filter("NOT passed").select("table_name", "rule_name", "violations")
    ) == [("dim_customer", "unique_key", 2)]


def test_strict_load_publishes_only_when_all_checks_pass(spark, location):
    forecast_df = make_df(spark, SHOP_FORECAST, "forecast_extract")
    folders_before = PublishedStar.open(spark, location).folders
    with pytest.raises(LoadRejectedError, match="not_positive"):
        load_strict(
            make_df(spark, with_record_numbers([*SHOP_SALES, line(units=0)])),
            forecast_df,
            location,
        )
    assert PublishedStar.open(spark, location).folders == folders_before
    rejection_report = read_published(spark, f"{location}/guards", "guard_report")
    assert rows(rejection_report.filter("violations > 0 OR published")) == [
        ("not_positive", 1, False)
    ]

    report = load_strict(
        make_df(spark, with_record_numbers([*SHOP_SALES, line()])),
        forecast_df,
        location,
    )
    assert rows(report.select("violations", "published")) == [(0, True)] * 8
    assert PublishedStar.open(spark, location).tables["fact_sales"].count() == 10


def test_merge_is_append_only_and_idempotent(spark, location):
    original = PublishedStar.open(spark, location)
    new_customer_row = line(
        "1/1/2011",
        customer=13,
        customer_key=14,
        customer_code="11014",
        city="Aachen",
        brand="Cord",
    )
    batch = [
        SHOP_SALES[0],
        *with_record_numbers(
            [line("5/5/2011", product_name="Renamed"), new_customer_row], start=20
        ),
    ]

    merged = merge_lines(valid_lines(make_df(spark, batch)), location)

    assert merged.folders[:1] == original.folders
    inserted = PublishedStar(spark, merged.folders[1:]).tables
    assert rows(inserted["fact_sales"].select("sales_key", "geography_key")) == [
        (10, 4),
        (11, 5),
    ]
    assert rows(inserted["dim_year"]) == [(2010,), (2011,)]
    assert rows(inserted["dim_brand"]) == [("Cord",)]
    assert rows(inserted["dim_customer"].select("customer_label")) == [
        ("Ito, Ren (11014)",)
    ]
    assert [
        inserted[name].count() for name in ("dim_date", "dim_product", "dim_country")
    ] == [730, 0, 0]
    assert (
        merge_lines(valid_lines(make_df(spark, batch)), location).folders
        == merged.folders
    )

    original.register("merged")
    merged.register("merged")
    assert spark.table("merged.fact_sales").agg(
        count("*"), F.sum("sales_amount")
    ).first() == (11, 680)


def test_merge_aborts_on_concurrent_publish(spark, location, monkeypatch):
    def collect_after_concurrent_publish(*args):
        with Releases(spark, location).publish(increment=True):
            pass
        return collect_members(*args)

    monkeypatch.setattr(
        "tallystar.plans.dimensions.collect_members", collect_after_concurrent_publish
    )
    with pytest.raises(RuntimeError, match="meanwhile"):
        merge_lines(
            valid_lines(make_df(spark, with_record_numbers([line()], start=20))),
            location,
        )
    assert Releases(spark, location).last_number() == 2


def test_release_includes_audit_reports(shop_star):
    assert rows(shop_star.report("source_reconciliation")) == [
        (2008, 3, 5, 300, 3, 5, 300, 0, 0, 0, True),
        (2009, 6, 8, 360, 6, 8, 360, 0, 0, 0, True),
    ]
    assert rows(shop_star.report("business_reconciliation")) == [
        (None, 660, 320, 340, None),
        (2008, 300, None, None, None),
        (2009, 360, 320, 40, 0.125),
    ]
    assert rows(shop_star.report("classification_crosscheck")) == [
        ("Business Account", False, 2, 900, 901, True, False),
        ("Individual", False, 1, 12, 12, False, False),
        ("Individual", True, 3, 10, 13, True, False),
    ]


def test_load_fails_when_cleaning_silently_drops_a_row(spark, location, monkeypatch):
    monkeypatch.setattr(
        evidence, "invalid_lines", lambda df: invalid_lines(df).limit(0)
    )
    sales_df = make_df(spark, with_record_numbers([line(), line(units=0)]))
    with pytest.raises(DataQualityError, match="source_reconciliation"):
        full_load.load_star(sales_df, make_df(spark, [], "forecast_extract"), location)
    assert Releases(spark, location).last_number() == 1


def test_refresh_and_merge_update_catalog_and_forecast(
    spark, shop_star, shop_location, tmp_path
):
    def assert_catalog_is_current(row_count):
        tables = PublishedStar.open(spark, location).tables
        assert all(
            rows(spark.table(f"follower.{name}")) == rows(df)
            for name, df in tables.items()
        )
        assert (
            spark.table("follower.fact_sales").count(),
            spark.table("shop.fact_sales").count(),
        ) == (row_count, 9)

    location = str(shutil.copytree(shop_location, tmp_path / "the star"))
    PublishedStar.open(spark, location).register("follower")
    assert_catalog_is_current(9)
    data_dir = write_inputs(
        tmp_path / "input", sales_extract=SHOP_SALES[:3], forecast_extract=SHOP_FORECAST
    )
    full_load.star_full_refresh(spark, data_dir, location)
    assert_catalog_is_current(3)
    for batch_size, orphan_count in ((4, 1), (9, 0)):
        merged = merge_lines(
            valid_lines(make_df(spark, SHOP_SALES[:batch_size])), location
        )
        assert merged.report("forecast_orphans").count() == orphan_count
    assert_catalog_is_current(9)
    assert rows(merged.tables["fact_forecast"].drop(*FORECAST_GRAIN)) == [
        (1, 100),
        (2, 50),
        (3, 170),
    ]
    assert merged.report("closing_checks").count() == 9
    measures_df = published_measures(spark, "no extracts here", location)
    assert measures_df.selectExpr(
        "sum(forecast)", "sum(sales) - sum(forecast)"
    ).first() == (320, 40)


def test_audit_and_adhoc_sql_read_stored_files_without_publishing(spark, location):
    (release_dir,) = PublishedStar.open(spark, location).folders
    make_df(spark, [("Acme",)], "brand string").write.parquet(
        f"{release_dir}/tables/dim_brand", mode="append"
    )
    report = full_load.star_constraint_audit(spark, "no extracts here", location)
    assert rows(report.filter("NOT passed").select("table_name", "rule_name")) == [
        ("dim_brand", "primary_key")
    ]
    assert rows(
        star_adhoc_sql(
            spark, "no extracts here", location, "SELECT count(*) FROM dim_brand"
        )
    ) == [(3,)]
    assert Releases(spark, location).current() == [release_dir]


def test_comparison_ignores_renumbered_surrogate_keys_and_counts_duplicates(
    shop_star, spark, tmp_path
):
    old = shop_star.tables
    renumbered_keys = {"geography_key": 5 - col("geography_key")}
    new = old | {
        "dim_geography": old["dim_geography"].withColumns(renumbered_keys),
        "dim_product": old["dim_product"].replace("Phones", "Mobiles"),
        "fact_sales": old["fact_sales"]
        .filter("sales_key != 2")
        .union(old["fact_sales"].filter("sales_key > 7")),
    }
    new["fact_sales"] = new["fact_sales"].withColumns(renumbered_keys)
    summary = compare_stars(old, new, str(tmp_path))
    assert rows(summary.filter("unchanged < new_rows")) == [
        ("dim_product", 3, 3, 0, 0, 1, 2),
        ("fact_sales", 9, 10, 2, 1, 0, 8),
    ]
    diff_df = read_published(spark, str(tmp_path), "dim_product")
    assert diff_df.select(
        "product_key", "old_row.category", "new_row.category"
    ).collect() == [(3, "Phones", "Mobiles")]

"""Tests for the outputs that profiling, quality and export jobs write in addition to the rows they return."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallystar.loading.csv_export import export_csv, read_star_csv
from tallystar.loading.history import customer_place_history
from tallystar.loading.sql_access import run_sql
from tallystar.profiling.estimates import (
    approx_distinct_customers,
    estimate_customers_from_sketches,
)
from tallystar.profiling.report import extract_profile_report
from tallystar.quality.reconciliation import reconcile, source_reconciliation
from tallystar.quality.unguarded import validation_report
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import Releases, read_published
from tests.helpers import rows
from tests.samples import line, with_record_numbers, write_inputs


def test_profile_writes_supporting_reports(spark, shop_dir, tmp_path):
    def read_report(name, *columns):
        return rows(read_published(spark, str(tmp_path), name).select(*columns or "*"))

    extract_profile_report(spark, shop_dir, str(tmp_path))
    assert len(read_report("null_counts")) == len(read_report("distinct_counts")) == 22
    assert read_report("named_segments", "has_name", "customers", "records") == [
        (False, 3, 6),
        (True, 3, 3),
    ]
    assert read_report("most_repeated", "repeat_rank", "copies", "customer_code")[
        :2
    ] == [(1, 3, "cs2"), (2, 2, "CS1")]
    assert read_report("repeat_histogram") == [(1, 4, 4), (2, 1, 2), (3, 1, 3)]
    assert read_report("yearly_revenue") == [
        (2008, 3, 300, 2, 200, None),
        (2009, 6, 360, 4, 280, 320),
    ]


def test_published_duplicate_histogram_accounts_for_every_row(spark, tmp_path):
    sales = with_record_numbers(
        [line(units=copies) for copies in range(1, 15) for _ in range(copies)]
    )
    extract_profile_report(
        spark, write_inputs(tmp_path / "input", sales_extract=sales), str(tmp_path)
    )
    assert rows(read_published(spark, str(tmp_path), "repeat_histogram")) == [
        (n, 1, n) for n in range(1, 15)
    ]


def test_sales_join_to_location_version_effective_on_order_date(spark, tmp_path):
    sales = [
        line("1/1/2009"),
        line("1/1/2009", city="Akron"),
        line("3/1/2009"),
        line("2/1/2009", city="Akron"),
    ]
    data_dir = write_inputs(
        tmp_path / "input",
        sales_extract=with_record_numbers([*sales, line("4/1/2009")]),
    )
    history_df = customer_place_history(spark, data_dir, str(tmp_path))
    assert rows(
        history_df.selectExpr(
            "version_no", "city", "month(valid_from)", "month(valid_to)", "sales"
        )
    ) == [
        (1, "Columbus", 1, 2, 20),
        (2, "Akron", 2, 3, 10),
        (3, "Columbus", 3, None, 20),
    ]
    versioned_df = read_published(spark, str(tmp_path), "versioned_lines")
    assert rows(versioned_df.select("record_no", "version_no")) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 2),
        (5, 3),
    ]


def test_validation_report_is_written_on_pass_or_fail(
    spark, shop_dir, awkward_dir, tmp_path
):
    for data_dir, passed in ((shop_dir, True), (awkward_dir, False)):
        validation_report(spark, data_dir, str(tmp_path))
        assert (
            rows(
                read_published(spark, str(tmp_path), "validation_report").select(
                    "all_passed"
                )
            )
            == [(passed,)] * 8
        )


def test_missing_fact_row_fails_reconciliation_for_its_year(spark, shop_dir, tmp_path):
    source_reconciliation(spark, shop_dir, str(tmp_path))
    fact_df, rejected_df = (
        read_published(spark, str(tmp_path), name)
        for name in ("fact_sales", "rejected_lines")
    )
    result = reconcile(
        sales_extract(spark, shop_dir), fact_df.filter("sales_key > 1"), rejected_df
    )
    assert rows(result.select("year", "balanced")) == [(2008, False), (2009, True)]


def test_stored_sketches_are_compact_and_reproduce_estimates(
    spark, large_dir, tmp_path
):
    estimates_df = approx_distinct_customers(spark, large_dir, str(tmp_path))
    sketches_df = read_published(spark, str(tmp_path), "customer_sketches")
    assert rows(estimate_customers_from_sketches(sketches_df)) == rows(estimates_df)
    assert sketches_df.agg(F.max(length("customers"))).first()[0] < 17_000


def test_csv_export_replaces_previous_export(spark, shop_star, tmp_path):
    export_csv(shop_star.tables, str(tmp_path))
    export_csv(
        {name: df.limit(1) for name, df in shop_star.tables.items()}, str(tmp_path)
    )
    assert (
        read_star_csv(spark, Releases(spark, str(tmp_path)).latest())[
            "fact_sales"
        ].count()
        == 1
    )


def test_run_sql_publishes_result(spark, shop_star, tmp_path):
    run_sql(
        shop_star.tables, "SELECT max(year) AS last_year FROM dim_year", str(tmp_path)
    )
    assert rows(read_published(spark, str(tmp_path), "result")) == [(2009,)]

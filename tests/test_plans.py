"""Tests for query plan properties that affect performance at scale but are not visible in results."""

import pytest

from tallystar.loading.tables import dim_product, fact_sales
from tallystar.operators.grouping import summarise_sets
from tallystar.plans.lines import valid_lines
from tallystar.profiling.columns import date_format_check
from tallystar.reports import jobs
from tallystar.sources.extracts import SALES_FIELDS, read_input, sales_extract
from tallystar.sources.json_arrays import read_entries, select_records
from tests.helpers import physical_plan
from tests.samples import line, with_record_numbers, write_inputs


@pytest.fixture
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_validation_filters_are_pushed_down_and_dates_are_parsed_once(
    verbose_spark, shop_dir
):
    plan = physical_plan(
        valid_lines(sales_extract(verbose_spark, shop_dir)).filter(
            "year(order_date) = 2009"
        )
    )
    assert "IsNotNull(continent)" in plan and "GreaterThan(quantity,0)" in plan
    assert "color:" not in plan
    assert plan.count("try_cast") == 1


def test_single_column_profile_prunes_other_columns(spark, shop_dir):
    assert "ReadSchema: struct<order_date:string>" in physical_plan(
        date_format_check(spark, shop_dir)
    )


def test_each_file_is_parsed_once(spark, awkward_dir):
    entries_df = read_entries(
        read_input(spark, awkward_dir, "extract_files"), SALES_FIELDS
    )
    assert (
        physical_plan(select_records(entries_df.filter("readable"))).count("from_json")
        == 1
    )


def test_partial_aggregation_uses_hash_aggregate_without_sort(spark, shop_dir):
    plan = physical_plan(dim_product(spark, shop_dir))
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_fact_keys_are_assigned_in_one_scan_without_global_sort(
    verbose_spark, generated_dir
):
    plan = physical_plan(fact_sales(verbose_spark, generated_dir))
    assert plan.count("sales_extract.parquet") == 1
    assert "SinglePartition" not in plan and "rangepartitioning" not in plan


def test_report_does_not_rescan_extract_after_aggregation(verbose_spark, awkward_dir):
    assert "sales_extract.parquet" not in physical_plan(
        jobs.kpi_summary(verbose_spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.kpi_summary,
        jobs.base_measures_cube,
        jobs.slice_star,
        jobs.dashboard_refresh,
        jobs.dashboard_under_slicers,
    ],
)
def test_reports_do_not_stage_every_product_customer_pair(
    spark, tmp_path, monkeypatch, job
):
    def summarise_sets_spy(*args):
        summaries = summarise_sets(*args)
        row_counts.extend(df.count() for df in summaries.values())
        return summaries

    row_counts = []
    products = range(12)
    customers = range(100)
    sales = [
        line(product_key=prod, customer_key=cust, city=str(cust))
        for prod in products
        for cust in customers
    ]
    monkeypatch.setattr("tallystar.plans.mart.summarise_sets", summarise_sets_spy)
    job(
        spark,
        write_inputs(
            tmp_path,
            sales_extract=with_record_numbers(sales),
            slicer_choices=[{"view_id": 1}],
        ),
    )
    # The matrix has the largest aggregate: ten customers by product, plus one row for all other customers.
    assert max(row_counts) <= 10 * len(products) + 1

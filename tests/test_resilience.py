"""Tests that results are unaffected by input file layout or lost shuffle output."""

import pytest

from tallystar.loading.tables import dim_geography, fact_sales
from tallystar.reports.jobs import customer_pareto
from tallystar.sources.extracts import input_path, sales_extract
from tallystar.sql_definitions import get_sql_definition
from tallystar.streaming.customers import stream_customer_upsert
from tests.helpers import assert_tables_equal, run_duckdb


def lose_shuffle_output(spark):
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("job", [dim_geography, fact_sales, customer_pareto])
def test_results_are_deterministic_when_shuffles_are_recomputed(
    shuffling_spark, generated_dir, job
):
    expected = run_duckdb(get_sql_definition(job), generated_dir)
    result = job(shuffling_spark, generated_dir)
    for _ in range(2):
        lose_shuffle_output(shuffling_spark)
        assert_tables_equal(result.toArrow(), expected)


@pytest.mark.parametrize("job", [fact_sales, stream_customer_upsert])
def test_results_are_independent_of_input_file_layout(
    spark, generated_dir, tmp_path, job
):
    repartitioned_df = (
        sales_extract(spark, generated_dir)
        .repartition(5, "record_no")
        .sortWithinPartitions("net_price")
    )
    repartitioned_df.write.parquet(input_path(str(tmp_path), "sales_extract"))
    assert_tables_equal(
        job(spark, str(tmp_path)).toArrow(),
        run_duckdb(get_sql_definition(job), generated_dir),
    )

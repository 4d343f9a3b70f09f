"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallystar.operators.sketches import approx_cardinality
from tallystar.profiling import estimates
from tallystar.sql_definitions import with_shared_ctes
from tests.helpers import arrow_rows, rows, run_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(sql, data_dir):
    return arrow_rows(run_duckdb(with_shared_ctes(sql), data_dir))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    profile = rows(estimates.approx_cardinality_profile(spark, data_dir))
    assert len(profile) == 18
    for column, non_null_count, approx_distinct in profile:
        counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM sales_extract"
        )
        ((exact_non_null, exact_distinct),) = query_exact_rows(counts_sql, data_dir)
        assert (non_null_count, approx_distinct) == (
            exact_non_null,
            pytest.approx(exact_distinct, rel=0.05),
        )


def test_approx_cardinality_ignores_duplicates_and_row_order(spark):
    df = spark.range(200_000, numPartitions=1)
    estimate = approx_cardinality(df).first().approx_distinct
    assert estimate == pytest.approx(200_000, rel=0.05)
    assert (
        approx_cardinality(df.union(df).repartition(7)).first().approx_distinct
        == estimate
    )


def test_stored_sketches_estimate_all_cube_subtotals(spark, data_dir):
    expected = query_exact_rows(
        """SELECT year, country_region, count(*), count(DISTINCT customer_key) FROM valid_lines
           GROUP BY CUBE (year, country_region) HAVING count(*) > 0""",
        data_dir,
    )
    actual = rows(estimates.approx_distinct_customers(spark, data_dir))
    assert actual == [
        (*fields, pytest.approx(customer_count, rel=0.05))
        for *fields, customer_count in expected
    ]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(
        query_exact_rows(
            "SELECT line_type, list(amount ORDER BY amount) FROM valid_lines GROUP BY ALL",
            data_dir,
        )
    )
    actual = rows(estimates.approx_line_amount_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(amounts)
    for line_type, percentile, line_count, amount in actual:
        min_rank = bisect_left(amounts[line_type], amount) + 1
        max_rank = bisect_right(amounts[line_type], amount)
        tolerance = 0.001 * line_count + 1
        assert line_count == len(amounts[line_type])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= line_count * percentile / 100
            <= max_rank + tolerance
        )

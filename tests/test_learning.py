"""Tests for model accuracy on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallystar.learning import customer_types, targets
from tallystar.operators.clustering import two_means
from tallystar.plans.mart import ExtractMart
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sql_definitions import with_shared_ctes
from tests.helpers import assert_tables_equal, rows, run_duckdb
from tests.samples import make_df, line, with_record_numbers


def squared_error(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("folder", ["generated_dir", "awkward_dir"])
def test_clusters_converge_with_sse_comparable_to_best_threshold_split(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    table = customer_types.purchase_pattern_clusters(spark, data_dir).toArrow()
    features_sql = """
        SELECT customer_key, ln(sum(lines)) AS log_lines, ln(sum(sales)) AS log_sales,
               list_sum(max(sales, 2)) / sum(sales) AS top_two_share
        FROM (SELECT customer_key, quarter, count(*) AS lines, sum(amount) AS sales FROM valid_lines GROUP BY ALL)
        GROUP BY ALL"""
    assert_tables_equal(
        table.drop("cluster_no"), run_duckdb(with_shared_ctes(features_sql), data_dir)
    )

    result = table.to_pandas().sort_values("log_sales")
    points = result[list(customer_types.CLUSTER_FEATURES)].to_numpy()
    labels = result.cluster_no.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in (0, 1)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    best_split_sse = min(
        squared_error(points[:i]) + squared_error(points[i:])
        for i in range(1, len(points))
    )
    assert centroids[1, 1] > centroids[0, 1]
    assert (nearest_centroid == labels).mean() >= 0.99
    assert (
        sum(squared_error(points[labels == label]) for label in (0, 1))
        <= 1.05 * best_split_sse
    )


def test_two_means_groups_identical_rows_and_splits_on_any_feature(spark):
    schema = "x double, y double"
    assert (
        rows(
            two_means(
                make_df(spark, [(1.0, 2.0)] * 3, schema), ["x", "y"], "x", "c"
            ).select("c")
        )
        == [(0,)] * 3
    )
    clustered_df = two_means(
        make_df(spark, [(1.0, 9.0), (1.0, 8.0), (1.1, -9.0)], schema),
        ["x", "y"],
        "x",
        "c",
    )
    assert dict(clustered_df.select("y", "c").collect()) == {9.0: 0, 8.0: 0, -9.0: 1}


@pytest.mark.parametrize(
    ("folder", "least_recall"), [("generated_dir", 0.8), ("large_dir", 0.9)]
)
def test_business_classifier_meets_min_recall_on_held_out_customers(
    spark, request, folder, least_recall
):
    result = (
        customer_types.business_account_classifier(
            spark, request.getfixturevalue(folder)
        )
        .toArrow()
        .to_pandas()
    )
    held_out = result[result.held_out]
    recall = (
        (held_out.predicted_business == held_out.is_business)
        .groupby(held_out.is_business)
        .mean()
    )
    assert recall.mean() >= least_recall
    assert result.score.between(0, 1).all() and result.customer_key.is_unique
    assert (result.held_out == (result.customer_key % 5 == 0)).all()


def test_held_out_labels_do_not_leak_into_scores(spark, generated_dir):
    sales_df = sales_extract(spark, generated_dir)
    relabelled_code = expr(
        "IF(customer_key % 5 = 0 AND customer_code IS NOT NULL, 'CS1', customer_code)"
    )
    original, perturbed = (
        rows(
            customer_types.classify_customers(ExtractMart(df)).select(
                "customer_key", "score"
            )
        )
        for df in (sales_df, sales_df.withColumn("customer_code", relabelled_code))
    )
    assert original == perturbed


def test_scores_stay_in_range_on_edge_case_rows(spark, awkward_dir):
    scores = (
        customer_types.business_account_classifier(spark, awkward_dir)
        .toArrow()["score"]
        .to_pylist()
    )
    assert scores and all(0 <= score <= 1 for score in scores)


def test_classifier_handles_single_class(spark):
    result_df = customer_types.classify_customers(
        ExtractMart(make_df(spark, with_record_numbers([line(customer=11), line()])))
    )
    assert rows(result_df) == [
        (10, False, True, 0, False),
        (11, False, False, 0, False),
    ]


@pytest.mark.parametrize(
    ("folder", "most_error"), [("generated_dir", 1.5), ("large_dir", 1.0)]
)
def test_forecast_error_is_bounded_relative_to_prior_year_baseline(
    spark, request, folder, most_error
):
    result_df = targets.learned_forecast_benchmark(
        spark, request.getfixturevalue(folder)
    )
    model_error, baseline_error = result_df.selectExpr(
        "sum(abs(predicted - sales))", "double(sum(abs(sales_py - sales)))"
    ).first()
    assert model_error < most_error * baseline_error


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir", "empty_dir"])
def test_every_country_brand_pair_with_history_has_finite_prediction(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    table = targets.learned_forecast_benchmark(spark, data_dir).toArrow()
    expected_sql = """
        SELECT country_region, brand, coalesce(sum(amount) FILTER (s.year = 2008), 0) AS sales_py,
               coalesce(sum(amount) FILTER (s.year = 2009), 0) AS sales, forecast
        FROM sold s LEFT JOIN (FROM forecast_cells WHERE year = 2009) USING (country_region, brand)
        GROUP BY ALL HAVING min(s.year) < 2009"""
    assert_tables_equal(
        table.drop("predicted"), run_duckdb(with_shared_ctes(expected_sql), data_dir)
    )
    assert all(0 <= value < float("inf") for value in table["predicted"].to_pylist())


def test_predictions_ignore_target_year_sales_and_planner_forecast(
    spark, generated_dir
):
    sales_df = sales_extract(spark, generated_dir)
    forecast_df = forecast_extract(spark, generated_dir)
    inflated_df = sales_df.withColumn(
        "quantity", expr("IF(contains(order_date, '2009'), quantity * 9, quantity)")
    )
    original, perturbed = (
        rows(
            targets.benchmark_targets(mart, 2009).select(
                "country_region", "brand", "predicted"
            )
        )
        for mart in (
            ExtractMart(sales_df, forecast_df),
            ExtractMart(inflated_df, forecast_df.limit(0)),
        )
    )
    assert original == perturbed

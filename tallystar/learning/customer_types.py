"""Validate the business/individual customer segmentation using purchase behaviour alone."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallystar.functions.customers import BUSINESS
from tallystar.operators.clustering import two_means
from tallystar.plans.mart import ExtractMart, Mart
from tallystar.reports.customers import summarize_quarterly_sales
from tallystar.sources.extracts import sales_extract
from tallystar.workspace import stage

CLUSTER_FEATURES = ("log_lines", "log_sales", "top_two_share")

# Classifier features as SQL expressions. Quarterly concentration is a weak signal for customers with
# few order lines, so an interaction term also weights top_two_share by log_lines.
CLASSIFIER_FEATURES = {
    "log_lines": "log_lines",
    "log_units_per_line": "ln(units) - log_lines",
    "log_unit_price": "log_sales - ln(units)",
    "top_two_share": "top_two_share",
    "concentrated_lines": "top_two_share * log_lines",
    "active_quarters": "double(active_quarters)",
}

# Customers whose key is divisible by this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5

_MAX_ITERATIONS = 1000


def build_purchase_features(mart: Mart, *keys: str) -> DataFrame:
    """Build purchase volume and seasonality features for each customer across all years."""
    sales_summary = summarize_quarterly_sales(mart.sales_by([*keys, "quarter"]), keys)
    return sales_summary.selectExpr(
        "*", "ln(order_lines) AS log_lines", "ln(double(sales)) AS log_sales"
    )


def cluster_customers(mart: Mart) -> DataFrame:
    """Assign customers to two clusters using only purchase features; cluster 1 has the higher spend."""
    features = build_purchase_features(mart, "customer_key").select(
        "customer_key", *CLUSTER_FEATURES
    )
    return two_means(
        stage(features, "features"), CLUSTER_FEATURES, "log_sales", "cluster_no"
    )


def classify_customers(mart: Mart) -> DataFrame:
    """Predict each customer's probability of being a business (``score``) from purchase features, not codes.

    Where the prediction and ``is_business`` disagree, the customer code should be reviewed.
    """
    customers = stage(
        build_purchase_features(mart, "customer_key", "customer_type").selectExpr(
            "customer_key",
            f"customer_type = '{BUSINESS}' AS is_business",
            f"pmod(customer_key, {HOLDOUT_MODULUS}) = 0 AS held_out",
            *(
                f"{expression} AS {name}"
                for name, expression in CLASSIFIER_FEATURES.items()
            ),
        ),
        "features",
    )
    scored = customers.withColumn(
        "score", _fit_logistic_regression(customers.filter("NOT held_out"))
    )
    return scored.selectExpr(
        "customer_key",
        "is_business",
        "held_out",
        "score",
        "score >= 0.5 AS predicted_business",
    )


def purchase_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by purchase behaviour to cross-check the two customer segments."""
    return cluster_customers(ExtractMart(sales_extract(spark, data_dir)))


def business_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict business accounts from purchases alone to cross-check the customer code rule."""
    return classify_customers(ExtractMart(sales_extract(spark, data_dir)))


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit a logistic regression with balanced class weights (businesses are rare) and return its score expression."""
    n_businesses, n_individuals = training.selectExpr(
        "count_if(is_business)", "count_if(NOT is_business)"
    ).first()
    if not n_businesses or not n_individuals:
        return lit(1.0 if n_businesses else 0.0)
    assembled = VectorAssembler(
        inputCols=list(CLASSIFIER_FEATURES), outputCol="features"
    ).transform(training)
    weighted = assembled.selectExpr(
        "features",
        "double(is_business) AS label",
        f"IF(is_business, {n_individuals / n_businesses}D, 1D) AS weight",
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.005, tol=1e-4, maxIter=_MAX_ITERATIONS
    ).fit(weighted)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the classifier did not converge in {_MAX_ITERATIONS} iterations"
        )
    # Round the coefficients for reproducible scores: floating-point sums vary slightly with task order.
    terms = [
        f"{coefficient:.6f}D * {name}"
        for name, coefficient in zip(CLASSIFIER_FEATURES, model.coefficients)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")

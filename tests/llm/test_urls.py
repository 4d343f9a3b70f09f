"""Tests for rule-based URL classification with a boosted-tree fallback. All URLs are synthetic."""

import random

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.boosting import fit_log_odds
from tallystar.llm.urls import Rule, apply_rules, classify_urls, train_url_model
from tests.llm.corpus import sorted_rows, documents, generate_text, read_rows


def pages(spark, urls):
    return documents(spark, list(enumerate(urls))).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs have a random host, many parameters, or one of two lookalike domains."""
    rng = random.Random(seed)
    for word in generate_text(seed, count):
        block_reason = rng.choice([None, None, None, "host", "query", "domain"])
        host = f"{rng.getrandbits(60):x}" if block_reason == "host" else word
        domain = rng.choice(
            ["one", "two"] if block_reason == "domain" else ["six", "ten", "won"]
        )
        query = "&".join(
            f"{name}=1"
            for name in "abcdef"[: 6 if block_reason == "query" else rng.randrange(3)]
        )
        yield f"https://{host}.{domain}.test/{word}/{rng.randrange(999)}?{query}", block_reason is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled_urls(1, 1500), (None, True), ("http://unlabelled.test", None)]
    return train_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean"), max_examples=1000
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/1?q=/x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, None),
        "x://É.com/de/://b.org/": ("É.com", "/de/://b.org/", "com/de/", "block"),
        "https://a.com:80/de/\n": ("a.com:80", "/de/\n", None, None),
        "https://cyborg/": ("cyborg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        row.url: row[2:]
        for row in apply_rules(pages(spark, cases), queries.URL_RULES).collect()
    } == cases
    tied_rules = [Rule("block", "b.c", "/d"), Rule("allow", "c", "/dee")]
    assert (
        apply_rules(pages(spark, ["a://b.c/dee"]), tied_rules).first().verdict
        == "block"
    )


def test_boosting_learns_feature_interaction(spark):
    points = np.random.default_rng(0).uniform(-1, 2, (2000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    log_odds = fit_log_odds(
        points[:1500], labels[:1500], ["x", "y"], trees=20, depth=3, rate=0.3
    )
    predictions_df = spark.createDataFrame(
        points[1500:].tolist(), "x double, y double"
    ).selectExpr(f"{log_odds} > 0")
    assert np.mean(np.ravel(predictions_df.collect()) == labels[1500:]) > 0.95


def test_held_out_accuracy(spark, model):
    labels = dict(labelled_urls(2, 500))
    results = classify_urls(pages(spark, labels), [], model).collect()
    assert (
        np.mean([(row.verdict == "block") == labels[row.url] for row in results]) > 0.97
    )


def test_edge_case_urls_are_classified_and_rules_override_model(spark, model):
    urls = [
        None,
        "",
        "://",
        "🙂",
        "http://a.test/" + "x/" * 50_000,
        "http://a.one.test/ok",
        "http://a.one.test/ok",
    ]
    results = (
        classify_urls(pages(spark, urls), [Rule("allow", "one.test", "/ok")], model)
        .orderBy("page_id")
        .collect()
    )
    assert [row.url for row in results] == urls
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_score <= 1
        for row in results
    )
    assert results[-1].verdict == "allow" and results[-1].block_score > 0.5
    assert classify_urls(pages(spark, []), [], model).collect() == []


def test_empty_training_set_defaults_to_allow(shuffling_spark):
    empty_model = train_url_model(
        shuffling_spark.createDataFrame([], "url string, blocked boolean")
    )
    assert (
        classify_urls(pages(shuffling_spark, ["http://a.test/"]), [], empty_model)
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_job_classifies_every_page(spark, generated_dir):
    results = queries.url_verdicts(spark, generated_dir).collect()
    assert sorted_rows((row.page_id,) for row in results) == sorted_rows(
        read_rows(generated_dir, "pages", ["page_id"])
    )
    model_agrees_with_rule = [
        (row.block_score > 0.5) == (row.verdict == "block")
        for row in results
        if row.rule
    ]
    assert np.mean(model_agrees_with_rule) > 0.8

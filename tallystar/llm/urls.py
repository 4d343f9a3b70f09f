"""Allow or block URLs using curated rules, falling back to boosted trees on lexical features.

Parsing, feature extraction, suffix statistics and scoring run in SQL. Only the bounded training sample leaves the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.boosting import fit_log_odds
from tallystar.llm.expressions import ascii_lower, entropy
from tallystar.llm.runtime import materialize_to_parquet
from tallystar.operators.joins import lookup
from tallystar.sources import filesystem
from tallystar.sources.releases import Releases, write_tables

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$')",
}
_FOLDS = 5
# Pseudocount that smooths each suffix's block rate towards the global rate.
_SMOOTHING = 10


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees compiled to a SQL expression, with the per-suffix label counts used for target encoding."""

    log_odds: str
    suffix_counts: Mapping[str, DataFrame]
    blocked_share: float

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the trees and suffix counts as one release at ``location``, replacing any existing model."""
        payload = {"log_odds": self.log_odds, "blocked_share": self.blocked_share}
        with Releases(spark, location).publish() as folder:
            write_tables(spark, self.suffix_counts, folder)
            filesystem.write_text(spark, f"{folder}/trees.json", json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> UrlModel:
        """Load the latest model from ``location``. The trees are executed as SQL, so only load trusted models."""
        folder = Releases(spark, location).latest()
        counts = {name: spark.read.parquet(f"{folder}/{name}") for name in _SUFFIXES}
        return cls(
            suffix_counts=counts,
            **json.loads(filesystem.read_text(spark, f"{folder}/trees.json")),
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``path`` with the longest matching ``rule`` and its ``verdict``.

    Ties go to the first rule listed. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    best_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = _with_url_parts(
        pages.select("page_id", col("url").cast("string"))
    ).withColumn("best", best_match)
    return parsed.select("page_id", "url", "host", "path", "best.rule", "best.verdict")


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Train a model on the ``url`` and boolean ``blocked`` columns, ignoring rows where either is null.

    Suffix statistics use all labelled rows. The trees are fitted on a hash-based sample of at most
    ``max_examples`` distinct rows. With no training data, the model allows every URL.
    """
    labelled = materialize_to_parquet(
        _with_url_parts(labelled.select(col("url").cast("string"), "blocked").dropna()),
        "labelled-urls",
    )
    blocked_share, distinct_count = labelled.agg(
        avg(col("blocked").cast("int")), approx_count_distinct("url")
    ).first()
    counts = {
        name: materialize_to_parquet(
            _count_out_of_fold_labels(labelled, name), "suffix-counts"
        )
        for name in _SUFFIXES
    }
    bucket = pmod(F.hash("url"), lit(max(distinct_count, 1)))
    sample = (
        labelled.filter(bucket < max_examples)
        .distinct()
        .orderBy(bucket, "url", "blocked")
        .limit(max_examples)
    )
    features_df, feature_names = _with_features(
        materialize_to_parquet(sample, "url-sample"), counts, blocked_share or 0.0
    )
    rows = np.array(
        sorted(features_df.select("blocked", *feature_names).collect()), float
    ).reshape(-1, len(feature_names) + 1)
    return UrlModel(
        fit_log_odds(
            rows[:, 1:], rows[:, 0], feature_names, num_trees, max_depth, learning_rate
        ),
        counts,
        blocked_share or 0.0,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run :func:`apply_rules` and add the model's ``block_score``, which sets the verdict where no rule matches.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored normally, as are very long URLs.
    A score equal to ``threshold`` is allowed. Duplicate rows and null ids are preserved; empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    features_df, _ = _with_features(
        rule_results, model.suffix_counts, model.blocked_share
    )
    scored = features_df.select(
        *rule_results.columns,
        expr(f"1 / (1 + exp(-({model.log_odds}))) AS block_score"),
    )
    prediction = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", prediction))


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(_url_or_empty(), _URL_PATTERN, group) for group in (1, 2)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path})


def _assign_fold() -> Column:
    return pmod(xxhash64(_url_or_empty()), lit(_FOLDS)).cast("int")


def _count_out_of_fold_labels(labelled: DataFrame, suffix: str) -> DataFrame:
    """Count total and blocked out-of-fold URLs for each suffix and fold, to prevent target leakage."""
    out_of_fold = [_assign_fold() != fold for fold in range(_FOLDS)]
    return labelled.groupBy(expr(_SUFFIXES[suffix]).alias("suffix")).agg(
        array(*map(count_if, out_of_fold)).alias("seen"),
        array(
            *(count_if(condition & col("blocked")) for condition in out_of_fold)
        ).alias("refused"),
    )


def _lexical_features() -> dict[str, Column]:
    url = _url_or_empty()
    host = col("host")
    path = col("path")
    query = regexp_extract(url, _URL_PATTERN, 3)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "path_vowel_ratio": match_ratio(path, "[aeiou]"),
        "host_hyphens": count_matches(host, "-"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "tracking_parameters": count_matches(
            query, "(?:^|[&;])(?:utm_[a-z]+|ref|[a-z]*clid)="
        ),
    }


def _with_features(
    urls: DataFrame, counts: Mapping[str, DataFrame], share: float
) -> tuple[DataFrame, list[str]]:
    feature_names = []
    for suffix, counts_df in counts.items():
        total_count, blocked_count = (
            coalesce(col(name)[_assign_fold()], lit(0)) for name in ("seen", "refused")
        )
        features = {
            f"{suffix}_popularity": floor(log2(total_count + 1)),
            f"{suffix}_blocked_share": (blocked_count + share * _SMOOTHING)
            / (total_count + _SMOOTHING),
        }
        keyed = urls.withColumn("suffix", expr(_SUFFIXES[suffix]))
        urls = (
            lookup(keyed, counts_df, ["suffix"], stored=True)
            .withColumns(features)
            .drop("suffix", "seen", "refused")
        )
        feature_names += features
    lexical_features = _lexical_features()
    return urls.withColumns(lexical_features), [*feature_names, *lexical_features]

"""Tests that value pair counts are exact regardless of batching or key skew."""

import random
from collections import Counter, defaultdict

import pytest

from tallystar.operators import pair_counts
from tallystar.operators.dependencies import dependency_strength
from tallystar.profiling import dependencies
from tallystar.sources.extracts import sales_extract
from tests.helpers import rows


def reference_dependency_strength(data, key_idx, value_idx):
    counts_by_key = defaultdict(Counter)
    for row in data:
        if row[key_idx] is not None and row[value_idx] is not None:
            counts_by_key[row[key_idx]][row[value_idx]] += 1
    violations = [
        counts.total() - max(counts.values()) for counts in counts_by_key.values()
    ]
    return (
        sum(counts.total() for counts in counts_by_key.values()),
        sum(violations),
        sum(map(bool, violations)),
        not any(violations),
    )


@pytest.mark.parametrize("size", [0, 3000])
def test_dependency_strength_matches_reference_across_batches_and_skewed_keys(
    shuffling_spark, monkeypatch, size
):
    monkeypatch.setattr(pair_counts, "_SLICE_ROWS", 200)
    shuffling_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(2)
    columns = ["key", "text", "copy", "blank"]
    keys = [rng.choice([7, 7, None, rng.randrange(300)]) for _ in range(size)]
    data = [
        (key, rng.choice([None, "", "7", "\0", "é", str(rng.randrange(99))]), key, None)
        for key in keys
    ]
    df = shuffling_spark.createDataFrame(
        data, "key long, text string, copy int, blank string"
    ).coalesce(2)
    index_pairs = [(i, j) for i in (0, 1, 3) for j in range(4) if i != j]
    expected = sorted(
        (columns[i], columns[j], *reference_dependency_strength(data, i, j))
        for i, j in index_pairs
    )
    assert rows(dependency_strength(df, ["key", "text", "blank"])) == expected


def test_dependency_strength_limits_shuffle_bytes_per_row(spark, large_dir):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    assert len(dependencies.dependency_strength(spark, large_dir).collect()) == 85
    assert (
        0
        < get_shuffle_write_bytes() - bytes_before
        < 120 * sales_extract(spark, large_dir).count()
    )

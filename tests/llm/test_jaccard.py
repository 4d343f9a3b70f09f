"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm.graphs import find_local_components
from tallystar.llm.jaccard import (
    SetSimilarityJoin,
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    reference_connected_components,
    generate_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def all_links(shingle_sets, threshold):
    for (a, x), (b, y) in combinations(
        [
            (doc_id, ngrams)
            for doc_id, ngrams in shingle_sets
            if ngrams and doc_id is not None
        ],
        2,
    ):
        if len(x & y) >= Fraction(str(threshold)) * len(x | y):
            yield min(a, b), max(a, b), len(x & y) / len(x | y)


def brute_force_clusters(rows, size, threshold):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    roots = reference_connected_components(
        dict(shingle_sets), [link[:2] for link in all_links(shingle_sets, threshold)]
    )
    return sorted_rows(
        (doc_id, len(ngrams), roots[doc_id]) for doc_id, ngrams in shingle_sets
    )


def generate_near_duplicates(seed, num_clusters=5, cluster_size=50):
    """Generate clusters of texts by lightly editing earlier ones. The small vocabulary causes chance overlaps."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 25)
    texts = []
    for _ in range(num_clusters):
        cluster = [rng.choices(vocabulary, k=rng.randint(5, 60))]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_component_root_is_minimum_node(edges):
    nodes, roots = find_local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (2, 0.7)])
def test_groups_match_brute_force(spark, size, threshold):
    rows = generate_near_duplicates(size)
    groups_df = similar_groups(
        documents(spark, rows), size, threshold, block_bytes=4000, tile_side=16
    )
    assert sorted_rows(groups_df) == brute_force_clusters(rows, size, threshold)


def test_pairs_match_brute_force(shuffling_spark):
    rows = generate_near_duplicates(7)
    canonical_ids = {
        shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    duplicate_pairs = [
        (canonical_ids[shingles(text, 3)], doc_id, 1.0)
        for doc_id, text in rows
        if text and doc_id not in canonical_ids.values()
    ]
    expected = [
        *all_links(zip(canonical_ids.values(), canonical_ids), 0.8),
        *duplicate_pairs,
    ]
    assert sorted_rows(
        similar_pairs(
            documents(shuffling_spark, rows), 3, 0.8, fragments=3, tile_side=8
        )
    ) == sorted_rows(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text("edge", 12)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, "\n".join(words[:11]).upper()),
        (3, " ".join(words[:10])),
    ]
    rows += [
        (4, "É b"),
        (5, "é b"),
        (6, "é  B"),
        (7, "b é"),
        (8, " ".join(generate_text("no id", 30))),
    ]
    expected = brute_force_clusters(rows, 3, 0.9)
    assert {
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (4, 1, 4),
        (6, 1, 5),
        (7, 1, 7),
        (901, 0, 901),
    } <= set(expected)
    assert sorted_rows(similar_groups(documents(spark, rows), 3, 0.9)) == expected


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    words = generate_text("hot", 200)
    pair_counts = []
    original_links = SetSimilarityJoin._links
    rows = [
        (
            doc_id,
            " ".join(
                [*words[: doc_id % 200], f"w{doc_id}", *words[doc_id % 200 + 1 :]]
            ),
        )
        for doc_id in range(1500)
    ]
    monkeypatch.setattr(
        SetSimilarityJoin,
        "_links",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_links(join, pairs),
    )
    assert sorted_rows(
        similar_groups(documents(spark, rows)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 3 * len(rows)


def test_deduplication_keeps_one_document_per_group(spark):
    words = generate_text("kept", 100)
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[1:])),
        (5, "same"),
        (5, "same"),
        (6, ""),
        (7, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        [(2,), (5,), (6,), (7,), (None,)]
    )


def test_handles_empty_table(spark):
    assert similar_groups(documents(spark, [])).collect() == []

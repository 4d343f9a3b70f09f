"""Tests for substring deduplication against a brute-force comparison of all sliding windows."""

import random

import numpy as np
import pytest

from tallystar.llm.substrings import estimate_counts, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text


def brute_force(rows, size):
    tokenized_docs = [
        ((doc_id is None, doc_id or 0), (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in tokenized_docs:
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            first_seen[window] = min(
                first_seen.get(window, (sort_key, start)), (sort_key, start)
            )
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        duplicate_starts = [
            pos
            for pos in range(len(words) - size + 1)
            if first_seen[tuple(words[pos : pos + size])] < (sort_key, pos)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def found(spark, rows, size, **options):
    result = remove_repeated_passages(documents(spark, rows), size, **options).collect()
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in result
    )


def test_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    unique_hashes, repeated_hashes = np.split(
        rng.choice(2**32, 2_000_000, replace=False).astype(np.uint32), [1_900_000]
    )
    estimates = estimate_counts(
        np.concatenate([unique_hashes, repeated_hashes, repeated_hashes]),
        np.ones(2_100_000, np.uint8),
    )
    assert (estimates[len(unique_hashes) :] == 2).all()
    assert 0 < (estimates[: len(unique_hashes)] == 2).mean() < 0.02


def test_preserves_first_occurrence_and_whitespace(spark):
    rows = [
        (2, "New  start\na b\tc  d\nnew end"),
        (1, "a b c d"),
        (3, "A b c"),
        (4, "z z z z z"),
    ]
    result = remove_repeated_passages(documents(spark, rows), 3).collect()
    assert {row.doc_id: (row.text, sorted_rows(row.removed)) for row in result} == {
        1: ("a b c d", []),
        2: ("New  start\nnew end", [(2, 6)]),
        3: ("A b c", []),
        4: ("z ", [(1, 5)]),
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    rows = rows + [(1000, text) for _, text in rows]
    assert found(spark, rows, 20) == sorted_rows(brute_force(rows, 20))


def test_deduplicates_frequent_passage_across_many_blocks(shuffling_spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices("abc", k=rng.randrange(60))
                + generate_text(0, 12) * (doc_id % 3 == 0)
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    assert found(shuffling_spark, rows, 8, block_bytes=1000) == sorted_rows(
        brute_force(rows, 8)
    )

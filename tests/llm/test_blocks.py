"""Tests for block sizes and result correctness under data skew and task recomputation."""

import numpy as np
import pyarrow as pa

from tallystar.llm import graphs
from tallystar.llm.blocks import BlockedCorpus
from tallystar.llm.substrings import remove_repeated_passages
from tallystar.workspace import stage
from tests.llm.corpus import sorted_rows, documents, generate_text
from tests.test_resilience import lose_shuffle_output


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(2000)] + [
        (None, "always the same")
    ] * 2000
    corpus = BlockedCorpus(documents(spark, rows), block_bytes=10_000)
    block_sizes = sorted_rows(
        corpus.scan(lambda block: pa.table({"rows": [len(block.texts)]}), "rows long")
    )
    assert np.sum(block_sizes) == len(rows) and np.max(block_sizes) < 250


def test_results_are_consistent_after_shuffle_output_loss(shuffling_spark):
    rows = [
        (doc_id, " ".join(generate_text(doc_id, 10) + generate_text(doc_id % 7, 25)))
        for doc_id in range(100)
    ]
    result_df = remove_repeated_passages(documents(shuffling_spark, rows)).select(
        "doc_id", "n_removed"
    )
    for _ in range(2):
        lose_shuffle_output(shuffling_spark)
        assert sorted_rows(result_df) == sorted_rows(
            (doc_id, 25 * (doc_id >= 7)) for doc_id in range(100)
        )


def test_finds_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_STORED_BYTES_PER_TASK", 100)
    edges = stage(
        spark.range(40).selectExpr("id AS a", "id + 2 AS b").repartition(4, "a"),
        "edges",
    )
    assert sorted_rows(graphs.find_component_roots(edges)) == sorted_rows(
        (node, node % 2) for node in range(2, 42)
    )

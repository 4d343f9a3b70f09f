"""Tests that lattice hashing finds near-duplicate vectors and never links pairs below the similarity threshold."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallystar.llm import embedding_dedup, queries
from tallystar.llm.embedding_dedup import find_near_duplicate_vectors
from tallystar.llm.lattice import (
    NEIGHBOURS,
    LatticeHash,
    find_nearest_points,
    probes_home_cell,
)
from tests.llm.corpus import sorted_rows, reference_connected_components, read_rows


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["node", "a", "n_links", "bucket"], lit("extra"))
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_pairs_with_cosine(cosine, count, rng):
    base, noise = rng.normal(size=(2, count, 64))
    base = normalize(base)
    return base, cosine * base + np.sqrt(1 - cosine**2) * normalize(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )


def brute_force(rows):
    ids = np.array([row[0] for row in rows])
    vectors = normalize(np.array([row[1] for row in rows]))
    adjacency = vectors @ vectors.T >= 0.9
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted_rows(
        (vec_id, int(links.sum()) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, links in zip(roots, adjacency)
    )


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_points(points)
    assert (
        len(NEIGHBOURS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [1000, 10**7])
def test_hash_tables_reach_target_recall_with_few_false_collisions(vectors):
    lsh = LatticeHash.sized_for(vectors, 0.9, 0.95, 4, seed=0)
    left, right = generate_pairs_with_cosine(0.9, 1000, np.random.default_rng(1))
    cells = [
        (lsh.cells(left, table), lsh.cells(right, table)) for table in range(lsh.tables)
    ]
    assert (
        np.any(
            [probes_home_cell(a, b) | probes_home_cell(b, a) for a, b in cells], axis=0
        ).mean()
        > 0.92
    )
    assert np.mean([a[:, 0] == np.roll(b[:, 0], 1) for a, b in cells]) < min(
        0.05, 2000 / vectors
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            *generate_pairs_with_cosine(0.900001, 300, rng),
            *generate_pairs_with_cosine(0.899999, 300, rng),
        ]
    )
    results = (
        find_near_duplicate_vectors(
            embeddings(spark, list(enumerate(vectors.tolist())))
        )
        .orderBy("vec_id")
        .collect()
    )
    assert np.mean([row.n_links == 1 for row in results[:600]]) > 0.96
    assert all(row.n_links <= 1 for row in results) and all(
        row.n_links == 0 and row.kept for row in results[600:]
    )


def test_links_in_skewed_bucket_are_counted_once_across_tiles_and_passes(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BYTES_PER_PASS", 2 << 20)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + rng.normal(0, 0.1, (100, 64))
    vectors = np.vstack(
        [cluster, cluster[:20], 3 * cluster[:5], rng.normal(size=(175, 64))]
    )
    rows = list(zip(rng.permutation(300).tolist(), vectors.tolist()))
    assert sorted_rows(
        find_near_duplicate_vectors(embeddings(shuffling_spark, rows), tile_side=32)
    ) == brute_force(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (31, [0.0, 1.0]),
        (31, [0.0, 1.0]),
        (32, [-1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None, 30, 32)] + [
        (31, 1, 31, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == sorted_rows(expected)
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_job_matches_brute_force(spark, generated_dir):
    rows = read_rows(generated_dir, "embeddings", ["vec_id", "embedding"])
    assert sorted_rows(queries.embedding_groups(spark, generated_dir)) == brute_force(
        rows
    )

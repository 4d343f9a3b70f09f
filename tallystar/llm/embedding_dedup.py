"""Cluster near-duplicate embeddings using lattice locality-sensitive hashing (LSH) and exact cosine similarity.

Identical vectors are deduplicated into one node. In each hash table, a node is assigned to its home cell and probes
a few neighbouring cells. Each cell compares its home nodes (``hosts``) with all nodes assigned to it (``guests``).
Matching pairs are never materialized as rows: for each node, a tile emits a match count and one edge that keeps its
component connected. A pair is counted only at its first collision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, monotonically_increasing_id

from tallystar.llm.buffers import to_list_array
from tallystar.llm.graphs import (
    find_component_roots,
    find_local_components,
    with_component_id,
)
from tallystar.llm.lattice import LatticeHash, probes_home_cell
from tallystar.llm.runtime import (
    materialize_with_cleanup,
    materialize_to_parquet,
    ship_package,
)
from tallystar.llm.tiles import TILE_SIDE, compare_in_tiles
from tallystar.operators.frames import union_all
from tallystar.operators.joins import lookup
from tallystar.operators.sizing import estimate_size_bytes

# Shuffle budget for batching hash tables into one pass. Tables that exceed it are searched one at a time.
_BYTES_PER_PASS = 256 << 20
_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_EMPTY_EDGES = pa.schema(
    dict.fromkeys(["node", "links", "a", "b"], pa.int64())
).empty_table()


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (minimum id in its connected component) and ``kept``.

    Pairs with a double-precision cosine similarity below ``threshold`` never match. A pair exactly at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability. Rows with identical vectors
    always match, including duplicate rows.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of different
    dimensions never match each other. A row with a null id matches nothing, has a null component and is kept.
    Rows that share an id form one node of the graph. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    spark = embeddings_df.sparkSession
    ship_package(spark)
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"IF({_VALID_VECTOR_FILTER}, embedding, NULL) AS embedding",
    )

    def build_clusters() -> DataFrame:
        distinct_df = (
            vectors_df.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("a"), count("*").alias("copies"))
        )
        nodes = materialize_to_parquet(
            distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        hashing = LatticeHash.sized_for(nodes.count(), threshold, recall, probes, seed)
        tables = range(hashing.tables)
        tables_per_pass = max(
            _BYTES_PER_PASS // (estimate_size_bytes(nodes) * (probes + 1) + 1), 1
        )
        edges_df = union_all(
            materialize_with_cleanup(
                spark,
                "links",
                partial(
                    _search_hash_tables,
                    nodes,
                    hashing,
                    table_batch,
                    threshold,
                    tile_side,
                ),
            )
            for table_batch in (
                tables[start : start + tables_per_pass]
                for start in tables[::tables_per_pass]
            )
        )
        row_nodes_df = materialize_to_parquet(
            lookup(vectors_df, nodes, ["embedding"], stored=True).drop("embedding"),
            "rows",
        )
        roots_df = find_component_roots(
            edges_df.select("a", "b")
            .union(row_nodes_df.select("a", "vec_id"))
            .filter("a != b")
        )
        link_counts_df = lookup(
            row_nodes_df,
            edges_df.groupBy("node").agg(F.sum("links").alias("links")),
            ["node"],
        )
        return with_component_id(link_counts_df, roots_df, "vec_id").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "component_id",
            "vec_id <=> component_id AS kept",
        )

    return materialize_with_cleanup(spark, "vector-groups", build_clusters)


def _search_hash_tables(
    nodes: DataFrame,
    hashing: LatticeHash,
    tables: range,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    """Return per-node counts of matches first found in ``tables`` (``links``), with edges from id ``a`` to ``b``."""
    schema = f"{nodes.schema.toDDL()}, cells array<long>"
    hashed_df = materialize_to_parquet(
        nodes.mapInArrow(
            partial(_assign_cells, hashing=hashing, tables=tables), schema
        ),
        "cells",
    )
    cells_per_table = hashing.probes + 1
    assignments_df = hashed_df.selectExpr(
        *nodes.columns, "posexplode(cells) AS (place, bucket)"
    ).selectExpr(
        *nodes.columns,
        "bucket",
        f"{tables.start} + place DIV {cells_per_table} AS table",
        f"place % {cells_per_table} = 0 AS is_row",
    )
    sizes_df = assignments_df.groupBy("bucket").agg(
        count_if("is_row").alias("n_rows"), count("*").alias("n_members")
    )
    sizes_df = materialize_to_parquet(
        sizes_df.filter("n_rows > 0 AND n_members > 1"), "cell-sizes"
    )
    members_df = lookup(
        assignments_df,
        sizes_df,
        ["bucket"],
        "inner",
        sizes_df.selectExpr("bucket", "n_members AS count"),
        stored=True,
    )
    compare_fn = partial(_build_tile_edges, hashing=hashing, threshold=threshold)
    return compare_in_tiles(
        members_df, compare_fn, "node long, links long, a long, b long", tile_side
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    batches: Iterable[pa.RecordBatch], hashing: LatticeHash, tables: range
) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch.slice(start, TILE_SIDE)
        for full_batch in batches
        for start in range(0, len(full_batch), TILE_SIDE)
    ):
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            dim_batch = batch.filter(pc.equal(dims, dim))
            vectors = _to_scaled_matrix(dim_batch["embedding"])
            cells = np.hstack([hashing.cells(vectors, table) for table in tables])
            yield dim_batch.append_column(
                "cells",
                to_list_array(
                    cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
                ),
            )


def _build_tile_edges(
    tile: pa.Table,
    hosts: np.ndarray,
    guests: np.ndarray,
    hashing: LatticeHash,
    threshold: float,
) -> pa.Table:
    vectors = _to_scaled_matrix(tile["embedding"])
    host, guest = _find_similar_pairs(vectors, hosts, guests, threshold)
    if not len(host):
        return _EMPTY_EDGES
    nodes, ids, copies = (tile[name].to_numpy() for name in ("node", "a", "copies"))
    first_collisions = _is_first_collision(
        vectors,
        host,
        guest,
        nodes[host] < nodes[guest],
        hashing,
        tile["table"][0].as_py(),
    )
    host = host[first_collisions]
    guest = guest[first_collisions]
    link_counts = np.bincount(
        np.append(host, guest), copies[np.append(guest, host)], len(tile)
    ).astype(np.int64)
    has_links = link_counts > 0
    members, roots = find_local_components(ids[host], ids[guest])
    columns = [
        nodes[has_links],
        link_counts[has_links],
        ids[has_links],
        roots[members.searchsorted(ids[has_links])],
    ]
    return pa.table(columns, schema=_EMPTY_EDGES.schema)


def _find_similar_pairs(
    vectors: np.ndarray, hosts: np.ndarray, guests: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    norm_products = np.outer(squared_norms[hosts], squared_norms[guests])
    cosines = np.divide(
        vectors[hosts] @ vectors[guests].T,
        np.sqrt(norm_products, out=norm_products),
        out=norm_products,
    )
    row, column = np.divmod(np.flatnonzero(cosines >= threshold), len(guests))
    not_self_pair = hosts[row] != guests[column]
    return hosts[row[not_self_pair]], guests[column[not_self_pair]]


def _is_first_collision(
    vectors: np.ndarray,
    host: np.ndarray,
    guest: np.ndarray,
    is_ascending: np.ndarray,
    hashing: LatticeHash,
    table: int,
) -> np.ndarray:
    """Return the indices of pairs that did not already collide in an earlier table or in a lower node's home cell."""
    in_pair = np.bincount(np.append(host, guest), minlength=len(vectors)) > 0
    compact_indices = np.cumsum(in_pair) - 1
    vectors = vectors[in_pair]
    host = compact_indices[host]
    guest = compact_indices[guest]
    pair_indices = np.arange(len(host))
    for table_idx in range(table + 1):
        cells = hashing.cells(vectors, table_idx)
        host_cells = cells[host[pair_indices]]
        guest_cells = cells[guest[pair_indices]]
        if table_idx < table:
            pair_indices = pair_indices[
                ~(
                    probes_home_cell(host_cells, guest_cells)
                    | probes_home_cell(guest_cells, host_cells)
                )
            ]
        else:
            pair_indices = pair_indices[
                is_ascending[pair_indices] | ~probes_home_cell(host_cells, guest_cells)
            ]
        if not len(pair_indices):
            break
    return pair_indices

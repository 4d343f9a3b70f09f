"""Connected components of similarity graphs, which mostly consist of small or dense clusters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallystar.llm.runtime import ship_package
from tallystar.operators.components import connected_components
from tallystar.operators.sizing import estimate_size_bytes

_MAX_EDGES_IN_MEMORY = 2_000_000
_STORED_BYTES_PER_TASK = 16 << 20


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges (``a``, ``b``) and the minimum node of each one's component."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    return nodes, nodes[roots]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the materialized edges (``a``, ``b``) to ``root``, its component's minimum node.

    Each task first contracts bounded chunks of edges into star graphs, which leaves little or no work for the
    distributed iterations.
    """
    ship_package(edges.sparkSession)
    coalesced = edges.select("a", "b").coalesce(
        estimate_size_bytes(edges) // _STORED_BYTES_PER_TASK + 1
    )
    return connected_components(
        coalesced.mapInArrow(_contract_edges, "a long, b long"), "a", "b"
    )


def with_component_id(rows: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """Add ``component_id``: the root of the ``node`` column, defaulting to the node itself."""
    joined = rows.join(roots.select(col("node").alias(node), "root"), node, "left")
    return joined.withColumn("component_id", coalesce("root", node)).drop("root")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        chunk = [first_batch]
        while (
            sum(map(len, chunk)) < _MAX_EDGES_IN_MEMORY
            and (batch := next(batches, None)) is not None
        ):
            chunk.append(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        yield pa.record_batch(list(find_local_components(*endpoints)), names=["a", "b"])

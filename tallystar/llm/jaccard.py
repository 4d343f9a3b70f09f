"""Exact Jaccard similarity join of word shingle sets, using vertical partitioning.

Follows Rong et al., "Fast and Scalable Distributed Set Similarity Joins" (2017). The global shingle ordering is
range-partitioned into fragments, which splits every set into segments. A pair's overlap is counted per fragment
and then summed, so no step of the join shuffles or holds a pair of complete sets.

Only pairs that can reach the threshold are verified. Such a pair shares a token in the prefixes of both sets, so
it appears in that token's *bucket*. It also passes size, position and parity filters, which have no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    coalesce,
    col,
    expr,
    first,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    size,
    xxhash64,
)

from tallystar.llm.blocks import BLOCK_BYTES
from tallystar.llm.buffers import flatten, encode_utf8
from tallystar.llm.graphs import find_component_roots, with_component_id
from tallystar.llm.runtime import (
    materialize_with_cleanup,
    materialize_to_parquet,
    temp_column_name,
)
from tallystar.llm.shingle_sets import build_shingle_sets
from tallystar.llm.tiles import TILE_SIDE, compare_in_tiles
from tallystar.operators.joins import lookup

_QUOTA_GROWTH = 8


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle yields one
    shingle; a null or blank text matches nothing. Two rows match if their similarity is at least ``threshold``.
    Rows that share an id are one node of the graph. A row with a null id matches nothing and has a null component.
    Empty input returns no rows. ``tuning`` is passed to :class:`SetSimilarityJoin` and never changes the result.

    The components are exact, but pairs that are already connected are skipped, so a large cluster of
    near-duplicates costs about one comparison per member.
    """

    def build() -> DataFrame:
        join = SetSimilarityJoin(docs, shingle_words, threshold, **tuning)
        return with_component_id(
            join.sets.select("doc_id", "n_shingles"), join.roots(), "doc_id"
        )

    return materialize_with_cleanup(docs.sparkSession, "similar-groups", build)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Return all matching pairs of distinct sets, as ids ``a`` and ``b`` with their ``similarity``.

    Rows with identical sets are represented by their minimum id, which is paired with each of the others at
    similarity 1. Edge cases are handled as in :func:`similar_groups`, which is far cheaper if only groups are needed.
    """

    def build() -> DataFrame:
        join = SetSimilarityJoin(docs, shingle_words, threshold, **tuning)
        return join.all_links().union(join.copies())

    return materialize_with_cleanup(docs.sparkSession, "similar-pairs", build)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows with the minimum id in their group, unchanged and deduplicated by id and text."""
    groups = similar_groups(docs, shingle_words, threshold)
    key_col, drop_id_col, rank_col = (temp_column_name() for _ in range(3))
    drop_ids = groups.filter("doc_id > component_id").select(
        col("doc_id").alias(drop_id_col)
    )
    # Partition null-id rows by text hash to avoid skew. The join and the window share one shuffle.
    keyed = docs.withColumn(key_col, coalesce("doc_id", xxhash64("text")))
    filtered = keyed.join(
        drop_ids,
        (col(key_col) == col(drop_id_col)) & col("doc_id").isNotNull(),
        "left_anti",
    )
    window = Window.partitionBy(key_col, xxhash64("text")).orderBy("doc_id")
    return (
        filtered.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


class SetSimilarityJoin:
    """The materialized tables of one similarity self-join. Each distinct set eligible for matching is a ``node``."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        fragments: int = 8,
        block_bytes: int = BLOCK_BYTES,
        tile_side: int = TILE_SIDE,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        # Two sets match when their overlap is at least this fraction of the sum of their sizes.
        self._share = self._threshold / (1 + self._threshold)
        self._tile_side = tile_side
        self.sets = materialize_to_parquet(
            build_shingle_sets(docs, shingle_words, self._threshold, block_bytes),
            "sets",
        )
        self._linkable = self.sets.dropna(subset=["doc_id", "set_key"])
        distinct = self._linkable.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("n_shingles", "shared", "parity")),
        )
        self._nodes = materialize_to_parquet(
            distinct.withColumns(
                {"n_shared": size("shared"), "node": monotonically_increasing_id()}
            ),
            "nodes",
        )
        self._segments = materialize_to_parquet(self._cut_into(fragments), "segments")
        self._postings = materialize_to_parquet(self._prefix_postings(), "postings")

    def roots(self) -> DataFrame:
        """Map every matched id (``node``) other than its component's minimum to that minimum (``root``).

        Each set is first compared with the most central set in its largest bucket. Sets outside a bucket's largest
        component are then compared with their best candidates in other components. The candidate limit grows each
        iteration until all candidates are checked.
        """
        non_leaders = self._postings.filter("node != leader").groupBy(
            col("node").alias("x")
        )
        checked = materialize_to_parquet(
            non_leaders.agg(max_by("leader", "n_members").alias("y")), "pairs"
        )
        roots = find_component_roots(
            materialize_to_parquet(self._links(checked).union(self.copies()), "links")
        )
        quota, complete = _QUOTA_GROWTH, False
        while not complete:
            candidates = self._candidates(
                with_component_id(self._postings, roots, "doc_id"), quota
            )
            count, complete = candidates.agg(F.count("*"), bool_and("complete")).first()
            if not count:
                break
            pairs = candidates.select("x", "y")
            edges = materialize_to_parquet(
                self._links(pairs.join(checked, ["x", "y"], "left_anti")), "links"
            )
            roots = find_component_roots(edges.select("a", "b").union(roots))
            checked = checked.union(pairs)
            quota = quota * _QUOTA_GROWTH
        return roots

    def all_links(self) -> DataFrame:
        """Return all pairs of nodes that meet the similarity threshold."""
        return self._links(
            self._candidates(
                self._postings.withColumn("component_id", col("node")), None
            )
        )

    def copies(self) -> DataFrame:
        """Return an edge from each set's minimum id to every other id with an identical set."""
        min_ids = self._nodes.selectExpr("set_key", "doc_id AS a")
        pairs = lookup(
            self._linkable.selectExpr("set_key", "doc_id AS b"),
            min_ids,
            ["set_key"],
            "inner",
            stored=True,
        )
        return pairs.filter("a < b").selectExpr("a", "b", "1D AS similarity")

    def _cut_into(self, fragments: int) -> DataFrame:
        """Split each node's tokens by fragment. Boundaries are quantiles of a sample of one token per set."""
        quantiles = [i / fragments for i in range(1, fragments + 1)]
        sampled_token = expr("shared[int(pmod(xxhash64(set_key), n_shared))]")
        pivots = (
            self._nodes.agg(percentile_approx(sampled_token, quantiles)).first()[0]
            or []
        )
        bounds = sorted({0, *pivots[:-1], np.iinfo(np.int64).max})
        segments = (
            f"filter(shared, token -> token > {low}L AND token <= {high}L)"
            for low, high in pairwise(bounds)
        )
        self._fragments = len(bounds) - 1
        explode_expr = f"posexplode(array({', '.join(segments)})) AS (fragment, tokens)"
        return self._nodes.selectExpr(
            "node", "doc_id", "n_shingles", explode_expr
        ).filter("size(tokens) > 0")

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of nodes ``x`` and ``y`` and return the pairs that meet the threshold."""
        joined = exploded = pairs.selectExpr(
            "x", "y", f"explode(sequence(0, {self._fragments - 1})) AS fragment"
        )
        for side in "xy":
            segments = self._segments.toDF(
                side, f"{side}_id", f"{side}_size", "fragment", f"{side}_tokens"
            )
            key_counts = exploded.selectExpr(side, "fragment", "1 AS count")
            joined = lookup(
                joined, segments, [side, "fragment"], "inner", key_counts, stored=True
            )
        overlaps = joined.groupBy(
            "x", "y", "x_id", "y_id", expr("x_size + y_size AS sizes")
        ).agg(F.sum(size(array_intersect("x_tokens", "y_tokens"))).alias("overlap"))
        return overlaps.filter(self._suffices("overlap", "sizes")).selectExpr(
            "least(x_id, y_id) AS a",
            "greatest(x_id, y_id) AS b",
            "overlap / (sizes - overlap) AS similarity",
        )

    def _prefix_postings(self) -> DataFrame:
        """Build the inverted index of prefix tokens, with one bucket per token.

        ``rest`` counts a set's tokens from that token onward, an upper bound on any overlap that starts there.
        """
        min_overlap = f"(n_shingles * {self._threshold.numerator} - 1) DIV {self._threshold.denominator} + 1"
        prefix = f"posexplode(slice(shared, 1, int(n_shared - ({min_overlap}) + 1))) AS (place, bucket)"
        postings = self._nodes.selectExpr(
            "node", "doc_id", "n_shingles", "n_shared", prefix
        ).selectExpr(
            "bucket", "node", "doc_id", "n_shingles", "n_shared - place AS rest"
        )
        buckets = postings.groupBy("bucket").agg(
            F.count("*").alias("n_members"),
            F.min("n_shingles").alias("smallest"),
            expr("min_by(node, struct(n_shingles - rest, doc_id)) AS leader"),
        )
        members = lookup(postings, buckets.filter("n_members > 1"), ["bucket"], "inner")
        return members.filter(self._suffices("rest", "n_shingles + smallest")).drop(
            "smallest"
        )

    def _candidates(self, postings: DataFrame, quota: int | None) -> DataFrame:
        """Materialize the cross-component pairs that pass all filters, at most ``quota`` per set and tile."""
        members = postings.select(
            "bucket", "node", "n_shingles", "rest", "component_id"
        )
        mixed_buckets = (
            members.groupBy("bucket", "component_id")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("n_members"),
                (F.sum("count") - F.max("count")).alias("n_rows"),
                max_by("component_id", "count").alias("main"),
            )
        )
        mixed_buckets = materialize_to_parquet(
            mixed_buckets.filter("n_rows > 0"), "mixed-buckets"
        )
        bucket_sizes = mixed_buckets.selectExpr("bucket", "n_members AS count")
        members = lookup(
            members, mixed_buckets, ["bucket"], "inner", bucket_sizes, stored=True
        )
        members = members.join(self._nodes.select("node", "n_shared", "parity"), "node")
        pairs = compare_in_tiles(
            members.withColumn("is_row", col("component_id") != col("main")),
            partial(_find_candidate_pairs, share=self._share, quota=quota),
            "x long, y long, complete boolean",
            self._tile_side,
        )
        return materialize_to_parquet(
            pairs.groupBy("x", "y").agg(bool_and("complete").alias("complete")), "pairs"
        )

    def _suffices(self, overlap: str, total_size: str) -> str:
        return f"({overlap}) * {self._share.denominator}L >= ({total_size}) * {self._share.numerator}L"


def _find_candidate_pairs(
    tile: pa.Table,
    rows: np.ndarray,
    columns: np.ndarray,
    share: Fraction,
    quota: int | None,
) -> pa.Table:
    """Return each row's top candidates in this tile. ``complete`` is false if ``quota`` excluded any."""

    def apply_outer(ufunc: np.ufunc, name: str) -> np.ndarray:
        values = tile[name].to_numpy()
        return ufunc.outer(values[rows], values[columns])

    signs = 1 - 2 * np.unpackbits(flatten(encode_utf8(tile["parity"]))[0]).reshape(
        len(tile), -1
    ).astype(np.float32)
    hamming_distance = (signs.shape[1] - signs[rows] @ signs[columns].T).astype(
        np.int64
    ) // 2
    max_overlap = np.minimum(
        apply_outer(np.minimum, "rest"),
        (apply_outer(np.add, "n_shared") - hamming_distance) // 2,
    )
    margin = (
        max_overlap * share.denominator
        - apply_outer(np.add, "n_shingles") * share.numerator
    )
    row, column = np.nonzero((margin >= 0) & apply_outer(np.not_equal, "component_id"))
    sort_order = np.lexsort((-margin[row, column], row))
    selected = sort_order[
        np.arange(len(row)) - row.searchsorted(row) < (quota or len(columns))
    ]
    x, y = tile["node"].to_numpy()[[rows[row[selected]], columns[column[selected]]]]
    return pa.table(
        {
            "x": np.minimum(x, y),
            "y": np.maximum(x, y),
            "complete": np.full(len(x), len(x) == len(row)),
        }
    )

"""Corpus-wide n-gram lookups that shuffle only a few bytes per n-gram.

A corpus has about as many n-grams as words, far too many to shuffle as rows or to broadcast. Instead, documents are
partitioned into blocks of bounded size and the hash space into shards; both counts scale with the corpus.
Each block sends one request per shard, with its distinct n-grams for that shard in packed arrays. Responses
preserve request order, so neither needs to carry an n-gram's position within the block.

A shard receives each n-gram at most once per block, which limits skew from frequent n-grams. Block assignment is
deterministic, so a retried task sends identical requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tallystar.llm.buffers import to_binary_array, flatten, encode_utf8
from tallystar.llm.runtime import (
    select_id_and_text,
    materialize_to_parquet,
    ship_package,
)
from tallystar.operators.frames import union_all

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_SHARD = 3
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Block:
    """One block's documents and the responses to each of its earlier requests (one byte per requested key)."""

    number: int
    shards: int
    doc_ids: pa.Array
    texts: list[bytes]
    answers: list[np.ndarray]

    def ask(self, keys: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack ``columns`` into one request row per shard, partitioned by the ascending 64-bit ``keys``."""
        key_shards = ((keys >> 32) * self.shards >> 32).astype(np.int32)
        offsets = np.flatnonzero(np.diff(key_shards, prepend=-1, append=self.shards))
        parts = {
            f"part{i}": to_binary_array(column, offsets).cast(pa.binary())
            for i, column in enumerate(columns)
        }
        shard_ids = key_shards[offsets[:-1]]
        return pa.table(
            {"block": np.full_like(shard_ids, self.number), "shard": shard_ids, **parts}
        )

    def answer_to(self, request_idx: int, num_keys: int) -> np.ndarray:
        """Return the response to a request, checking that it has exactly ``num_keys`` entries."""
        if len(self.answers[request_idx]) != num_keys:
            raise RuntimeError(
                "the documents changed between two passes; store them first"
            )
        return self.answers[request_idx]


class BlockedCorpus:
    """Documents hash-partitioned into blocks of about ``block_bytes``. An oversized document enlarges its block."""

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        ship_package(docs_df.sparkSession)
        docs_df = (
            select_id_and_text(docs_df)
            .fillna({"text": ""})
            .withColumn("draw", xxhash64("doc_id", "text"))
        )
        row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
        key_sizes_df = docs_df.groupBy("draw").agg(
            F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("single")
        )
        total_bytes, max_duplicate_bytes = key_sizes_df.selectExpr(
            "coalesce(sum(total), 0)", "coalesce(max(total - single), 0)"
        ).first()
        if max_duplicate_bytes > block_bytes:
            # Duplicate rows hash to the same block. Hash a generated id instead, materialized to keep it stable.
            docs_df = materialize_to_parquet(
                docs_df.withColumn("draw", xxhash64(monotonically_increasing_id())),
                "documents",
            )
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
        self._shards = max(math.ceil(num_blocks / _BLOCKS_PER_SHARD), parallelism)
        self._docs = docs_df.select(
            "doc_id", "text", pmod("draw", lit(num_blocks)).cast("int").alias("block")
        )

    def scan(
        self,
        block_fn: Callable[[Block], pa.Table],
        schema: str,
        response_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``block_fn`` to every block, attaching that block's responses from ``response_dfs``."""
        num_shards = self._shards
        num_requests = len(response_dfs)

        def process_block(docs: pa.Table, responses: pa.Table | None) -> pa.Table:
            docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            response_arrays = [
                flatten(
                    encode_utf8(
                        responses.filter(pc.field("question") == request_idx).sort_by(
                            "shard"
                        )["answer"]
                    )
                )[0]
                for request_idx in range(num_requests)
            ]
            texts = encode_utf8(docs["text"]).to_pylist()
            return block_fn(
                Block(
                    docs["block"][0].as_py(),
                    num_shards,
                    docs["doc_id"].combine_chunks(),
                    texts,
                    response_arrays,
                )
            )

        blocks = self._docs.groupBy("block")
        if not response_dfs:
            return blocks.applyInArrow(lambda docs: process_block(docs, None), schema)
        indexed_responses_df = union_all(
            df.withColumn("question", lit(i)) for i, df in enumerate(response_dfs)
        )
        return blocks.cogroup(indexed_responses_df.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def consult(
        self,
        request_fn: Callable[[Block], pa.Table],
        dtypes: Sequence[type],
        response_fn: Callable[..., np.ndarray],
        response_dfs: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Shuffle every block's requests to the shards and return the responses for use in a later scan.

        ``response_fn`` receives one shard's request columns as NumPy arrays of ``dtypes`` and returns one byte per row.
        """

        def process_shard(requests: pa.Table) -> pa.Table:
            parts = [
                flatten(encode_utf8(requests[f"part{i}"])) for i in range(len(dtypes))
            ]
            responses = response_fn(
                *(data.view(dtype) for (data, _), dtype in zip(parts, dtypes))
            ).astype(np.uint8)
            block_responses = to_binary_array(
                responses, parts[0][1] // np.dtype(dtypes[0]).itemsize
            )
            return requests.select(["block", "shard"]).append_column(
                "answer", block_responses.cast(pa.binary())
            )

        schema = "block int, shard int, " + ", ".join(
            f"part{i} binary" for i in range(len(dtypes))
        )
        requests_df = self.scan(request_fn, schema, response_dfs)
        return requests_df.groupBy("shard").applyInArrow(
            process_shard, "block int, shard int, answer binary"
        )

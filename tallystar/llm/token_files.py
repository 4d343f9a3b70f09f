"""Compact storage for a tokenized corpus, using frequency-ranked ids and variable-length encoding.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent tokens take one byte each. The
output has three directories, all written through Spark's commit protocol so task retries leave no partial files:

``frames``  blocks of whole documents, partitioned by shard and sorted by ``doc_id``: their ids and lengths, plus
            the raw ``control`` and ``data`` streams of :mod:`tallystar.llm.varbyte`, in uncompressed Parquet;
``ranks``   the token id and corpus frequency for each rank;
``shards``  the starting token offset of each shard. It is written last and serves as the completion marker.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, explode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallystar.llm import varbyte
from tallystar.llm.buffers import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_row_ranges,
    iter_text_slices,
)
from tallystar.llm.chunk_cache import ChunkCache
from tallystar.llm.runtime import (
    select_id_and_text,
    materialize_to_parquet,
    ship_package,
)
from tallystar.workspace import scratch_scope

_FRAMES_SCHEMA = "offset long, doc_ids array<long>, lengths array<long>, control binary, data binary, shard int"
_RANKS_SCHEMA = "rank int, token_id int, count long"
_SHARDS_SCHEMA = "shard int, start long"
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_FRAME_TOKENS = 1 << 17
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabulary alphabet: printable Latin-1 bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new ``location``.

    Null text is treated as empty and produces only ``end_id``. Rows are never truncated or deduplicated. Ties on
    ``doc_id`` are broken by a hash of the text, and null ids sort last. Empty input produces a valid, empty
    corpus. If ``specials_as_text`` is set, special token strings are encoded as ordinary text.

    Texts are sorted, tokenized and counted once into temporary frames, which are re-encoded by rank and deleted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    id_limit = (
        max(end_id, *Tokenizer.from_str(definition.value).get_vocab().values()) + 1
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_frames(
            batches, load_encoder(definition.value, specials_as_text), end_id, id_limit
        )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope(spark):
        staged = materialize_to_parquet(
            sorted_docs.mapInArrow(
                tokenize, f"{_FRAMES_SCHEMA}, counts map<long, long>"
            ),
            "token-draft",
            **_UNCOMPRESSED_OPTIONS,
        )
        counts = staged.selectExpr("explode(counts) AS (token_id, count)")
        ranked_tokens = sorted(
            counts.groupBy("token_id").sum("count").collect(),
            key=lambda row: (-row[1], row[0]),
        )
        id_to_rank = np.zeros(id_limit, np.uint32)
        id_to_rank[[row[0] for row in ranked_tokens]] = np.arange(len(ranked_tokens))
        unranked_frames = staged.drop("counts").dropna(subset=["shard"])
        frames = unranked_frames.mapInArrow(
            lambda batches: _reencode_by_rank(batches, id_to_rank), _FRAMES_SCHEMA
        )
        writer = frames.sortWithinPartitions("shard", "offset").write.options(
            **_UNCOMPRESSED_OPTIONS
        )
        writer.parquet(f"{location}/frames", partitionBy="shard")
    _write_rows(
        spark,
        [(rank, *row) for rank, row in enumerate(ranked_tokens)],
        _RANKS_SCHEMA,
        f"{location}/ranks",
    )
    _write_rows(
        spark,
        _compute_shard_offsets(spark, location),
        _SHARDS_SCHEMA,
        f"{location}/shards",
    )


def read_token_files(
    spark: SparkSession, location: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``as_bytes`` is set, little-endian 32-bit integers that a trainer can memory-map.
    """
    ship_package(spark)
    shard_offsets = dict(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{location}/shards").collect()
    )
    ranks = sorted(
        spark.read.schema(_RANKS_SCHEMA).parquet(f"{location}/ranks").collect()
    )
    tables = spark.sparkContext.broadcast(
        (shard_offsets, np.array([row.token_id for row in ranks], "<i4"))
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{location}/frames")
    return frames.mapInArrow(
        lambda batches: _decode_documents(batches, tables, as_bytes), schema
    )


@lru_cache(maxsize=1)
def load_encoder(definition: str, specials_as_text: bool) -> ChunkCache:
    """Build a caching encoder from a tokenizer's JSON definition, once per process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    split_by_word = _splits_at_word_ends(tokenizer)
    tokenize_word = tokenizer.model.tokenize

    def encode(chunk: str) -> list[int]:
        # Fast path: a plain word is a single pre-token, and calling the model directly saves two thirds of the time.
        if split_by_word and _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return [
                token.id
                for token in tokenize_word(
                    codecs.charmap_decode(chunk.encode(), "strict", _BYTE_ALPHABET)[0]
                )
            ]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkCache(encode, split_by_word, tokenizer.get_vocab_size() - 1)


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose special tokens cannot be split at a word end."""
    pre_tokenizer = tokenizer.pre_tokenizer
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[^\s.,]*>", token.content) and not token.rstrip
            for token in special_tokens
        )
    )


def _encode_frames(
    batches: Iterable[pa.RecordBatch], encoder: ChunkCache, end_id: int, id_limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's frames, followed by a row containing only its token ``counts``."""
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    counts = np.zeros(id_limit, np.int64)
    for doc_ids, texts in iter_text_slices(batches):
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts += np.bincount(ids, minlength=id_limit)
        for row_range in iter_row_ranges(offsets, _FRAME_TOKENS):
            bounds = offsets[row_range.start : row_range.stop + 1]
            control, data = varbyte.encode(ids[bounds[0] : bounds[-1]])
            frame = pa.record_batch(
                {
                    "offset": [tokens_written + bounds[0]],
                    "doc_ids": to_list_array(
                        doc_ids[row_range], np.array([0, len(bounds) - 1])
                    ),
                    "lengths": [np.diff(bounds)],
                    "control": [control],
                    "data": [data],
                    "shard": pa.array([shard], pa.int32()),
                    "counts": pa.nulls(1, pa.map_(pa.int64(), pa.int64())),
                }
            )
            yield frame
        tokens_written += len(ids)
    if tokens_written:
        nonzero_counts = list(
            zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())
        )
        yield pa.RecordBatch.from_pylist([{"counts": nonzero_counts}], frame.schema)


def _decode_frames(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each frame as a single-row batch, with its decoded values and document offsets."""
    for batch in batches:
        for i in range(len(batch)):
            offsets = lengths_to_offsets(batch["lengths"][i].values.to_numpy())
            values = varbyte.decode(
                batch["control"][i].as_py(), batch["data"][i].as_py(), offsets[-1]
            )
            yield batch.slice(i, 1), values, offsets


def _reencode_by_rank(
    batches: Iterable[pa.RecordBatch], id_to_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for frame, ids, _ in _decode_frames(batches):
        control, data = varbyte.encode(id_to_rank.take(ids))
        yield pa.record_batch(
            {
                **dict(zip(frame.column_names, frame.columns)),
                "control": [control],
                "data": [data],
            }
        )


def _decode_documents(
    batches: Iterable[pa.RecordBatch], tables: Broadcast, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    shard_offsets, rank_to_id = tables.value
    for frame, ranks, offsets in _decode_frames(batches):
        ids = rank_to_id.take(ranks)
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"].flatten(),
                "start": shard_offsets[frame["shard"][0].as_py()]
                + frame["offset"][0].as_py()
                + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary_array(ids, offsets).cast(pa.binary())
                    if as_bytes
                    else to_list_array(ids, offsets)
                ),
            }
        )


def _compute_shard_offsets(spark: SparkSession, location: str) -> list[tuple[int, int]]:
    """Compute ``(shard, starting token offset)`` pairs from the committed files."""
    lengths = (
        spark.read.schema(_FRAMES_SCHEMA)
        .parquet(f"{location}/frames")
        .select("shard", explode("lengths"))
    )
    shard_sizes = dict(sorted(lengths.groupBy("shard").sum("col").collect()))
    return list(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _write_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Write rows to Parquet via Arrow; passing a list would start a second Python worker pool on every executor."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))
    spark.createDataFrame(table).coalesce(1).write.parquet(path)

"""Exact value-pair counts for many column pairs, in one compact shuffle.

Shuffling one row per value pair would move twenty times the size of the table. Instead, each task pre-aggregates
a chunk of rows and sends each shard its counts as one compressed block. Pairs are normally sharded by key. Pairs
with a skewed key are sharded by value, so that no key overloads a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.functions.text import quoted
from tallystar.operators.frames import unpivot_expressions

# Size of the chunk a task aggregates at once. Each shard receives the pairs of about as many rows.
_SLICE_ROWS = 500_000
_SLICE_BYTES = 128 << 20

# A key is skewed if it has over a quarter of a shard's rows, so there are fewer than four skewed keys per shard.
_HEAVY_KEY_FRACTION = 0.25


def count_most_frequent_values(df: DataFrame, determinants: Sequence[str]) -> DataFrame:
    """Count the rows ``compared`` and the rows with the most frequent dependent value (``commonest``).

    The result has one row per ``determinant``, ``dependent`` and determinant value (``key``), with both columns
    identified by their index in ``df``. Values are compared as strings, and rows with a null in either column
    are excluded.
    """
    value_exprs = {
        index: f"binary(string({quoted(column)}))"
        for index, column in enumerate(df.columns)
    }
    key_exprs = {
        index: value_exprs[index] for index in map(df.columns.index, determinants)
    }
    row_count = df.count()
    num_shards = max(
        math.ceil(row_count / _SLICE_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    key_counts_df = (
        unpivot_expressions(df, [], key_exprs, "place", "key")
        .dropna()
        .groupBy("place", "key")
        .count()
    )
    skewed_rows = key_counts_df.filter(
        col("count") > _HEAVY_KEY_FRACTION * row_count / num_shards
    ).collect()
    skewed_keys = {
        index: [bytes(row.key) for row in skewed_rows if row.place == index]
        for index in key_exprs
    }
    return (
        df.selectExpr(
            *(f"{expr} AS value_{index}" for index, expr in value_exprs.items())
        )
        .mapInArrow(
            _make_block_packer(skewed_keys, num_shards),
            "determinant int, shard int, block binary",
        )
        .repartition(num_shards, "determinant", "shard")
        .groupBy("determinant", "shard")
        .applyInArrow(
            _make_block_merger(),
            "determinant int, dependent int, key binary, compared bigint, commonest bigint",
        )
        .groupBy("determinant", "dependent", "key")
        .agg(F.sum("compared").alias("compared"), F.max("commonest").alias("commonest"))
    )


def _make_block_packer(
    skewed_keys_by_column: Mapping[int, list[bytes]], num_shards: int
) -> Callable:
    """Return a function that packs pair counts into blocks. It is a closure so workers don't need this library."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
            if num_rows >= _SLICE_ROWS or num_bytes >= _SLICE_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield pa.Table.from_batches(buffer)

    def encode(table: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
        """Return the concatenated column dictionaries and each column's indices into them, with -1 for null."""
        columns = [
            column.combine_chunks().dictionary_encode() for column in table.columns
        ]
        offsets = np.cumsum([0, *(len(column.dictionary) for column in columns)])
        codes = [
            pc.add(column.indices, offset).fill_null(-1).to_numpy()
            for column, offset in zip(columns, offsets)
        ]
        return pa.concat_arrays([column.dictionary for column in columns]), codes

    def count_pairs(keys: np.ndarray, values: np.ndarray, dependent: int) -> np.ndarray:
        non_null = (keys >= 0) & (values >= 0)
        pairs, row_counts = np.unique(
            keys[non_null] << 32 | values[non_null], return_counts=True
        )
        return np.array(
            [
                np.full(len(pairs), dependent),
                pairs >> 32,
                pairs & 0xFFFFFFFF,
                row_counts,
            ],
            np.int32,
        )

    def serialize_block(dictionary: pa.Array, counts: np.ndarray) -> bytes:
        dependents, keys, values, row_counts = counts
        table = pa.table(
            {
                "dependent": dependents,
                "key": dictionary.take(keys),
                "value": dictionary.take(values),
                "rows": row_counts,
            }
        )
        sink = pa.BufferOutputStream()
        pq.write_table(
            table, sink, compression="zstd", write_statistics=False, store_schema=False
        )
        return sink.getvalue().to_pybytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"determinant": pa.int32(), "shard": pa.int32(), "block": pa.binary()}
        )
        for dictionary, codes in map(encode, iter_chunks(batches)):
            shard_by_code = np.array(
                [crc32(value) % num_shards for value in dictionary.to_pylist()],
                np.min_scalar_type(num_shards),
            )
            for determinant, skewed_keys in skewed_keys_by_column.items():
                pair_counts = (
                    count_pairs(codes[determinant], values, dependent)
                    for dependent, values in enumerate(codes)
                    if dependent != determinant
                )
                counts = np.hstack([np.empty((4, 0), np.int32), *pair_counts])
                is_skewed = np.asarray(
                    pc.is_in(dictionary, pa.array(skewed_keys, dictionary.type))
                )
                target_shards = shard_by_code[
                    np.where(is_skewed[counts[1]], counts[2], counts[1])
                ]
                indices_by_shard = np.split(
                    np.argsort(target_shards, kind="stable"),
                    np.cumsum(np.bincount(target_shards)),
                )
                blocks = {
                    shard: serialize_block(dictionary, counts[:, indices])
                    for shard, indices in enumerate(indices_by_shard)
                    if len(indices)
                }
                yield pa.record_batch(
                    [[determinant] * len(blocks), list(blocks), list(blocks.values())],
                    schema=schema,
                )

    return pack


def _make_block_merger() -> Callable:
    """Return a function that merges the blocks of one determinant and shard and aggregates the counts by key."""

    def merge(blocks: pa.Table) -> pa.Table:
        counts = pa.concat_tables(
            pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)
            for block in blocks["block"]
        )
        results = []
        for dependent in pc.unique(counts["dependent"]):
            dependent_counts = counts.filter(pc.equal(counts["dependent"], dependent))
            pair_counts = dependent_counts.group_by(
                ["key", "value"], use_threads=False
            ).aggregate([("rows", "sum")])
            key_counts = pair_counts.group_by("key", use_threads=False).aggregate(
                [("rows_sum", "sum"), ("rows_sum", "max")]
            )
            result = {
                "determinant": pa.repeat(blocks["determinant"][0], len(key_counts)),
                "dependent": pa.repeat(dependent, len(key_counts)),
                "key": key_counts["key"],
                "compared": key_counts["rows_sum_sum"],
                "commonest": key_counts["rows_sum_max"],
            }
            results.append(pa.table(result))
        return pa.concat_tables(results)

    return merge

"""Build each document's set of word shingles, in a global order of ascending document frequency."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tallystar.llm.blocks import Block, BlockedCorpus
from tallystar.llm.buffers import lengths_to_offsets
from tallystar.llm.words import is_run_start, hash_windows, hash_words

_PARITY_BITS = 1024
_HASH_BITS = 57
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, shared array<long>, parity binary"
)


def build_shingle_sets(
    docs: DataFrame, size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``. Rows sharing enough shingles to reach ``threshold`` also get:

    ``shared``   the shingles that also occur in other rows, as sorted tokens. Each token stores the document frequency
                 bucket in its high bits and the shingle hash in its low bits, so tokens sort in the global order.
                 Shingles unique to the row are omitted: they would sort first and cannot overlap with other sets.
    ``set_key``  a 128-bit digest that is the same for identical sets.
    ``parity``   a bitmap with one parity bit per token residue. The Hamming distance between two bitmaps is a lower
                 bound on the size of the sets' symmetric difference.
    """
    corpus = BlockedCorpus(docs, block_bytes)
    frequency_buckets = corpus.consult(
        partial(_count_shingles, size=size), [np.uint32, np.uint8], _bucket_frequencies
    )
    return corpus.scan(
        partial(_order_sets, size=size, threshold=threshold),
        _SETS_SCHEMA,
        [frequency_buckets],
    )


def _hash_shingles(text: bytes, size: int) -> np.ndarray:
    words = hash_words(text.lower())
    hashes = np.sort(hash_windows(words, min(size, len(words)) or 1))
    return hashes[is_run_start(hashes)]


def _count_shingles(block: Block, size: int) -> pa.Table:
    keys, counts = np.unique(
        np.concatenate([_hash_shingles(text, size) for text in block.texts]),
        return_counts=True,
    )
    return block.ask(
        keys, keys.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
    )


def _bucket_frequencies(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log scale: 0 for shingles in a single row, plus 2 for each doubling.

    Shingles with colliding addresses are counted together, and per-block counts are capped at 255. Both only change
    a shared shingle's position in the order, consistently across rows, and the join is exact under any order.
    """
    _, inverse = np.unique(addresses, return_inverse=True)
    return np.minimum(np.ceil(2 * np.log2(np.bincount(inverse, counts))), 63).astype(
        np.uint8
    )[inverse]


def _order_sets(block: Block, size: int, threshold: Fraction) -> pa.Table:
    shingle_sets = [_hash_shingles(text, size) for text in block.texts]
    sizes = [len(shingle_set) for shingle_set in shingle_sets]
    keys, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    tokens = block.answer_to(0, len(keys)).astype(np.int64) << _HASH_BITS | (
        keys >> 64 - _HASH_BITS
    ).astype(np.int64)
    rows = []
    for shingles, doc_tokens in zip(
        shingle_sets, np.split(tokens[inverse], lengths_to_offsets(sizes)[1:-1])
    ):
        shared = doc_tokens[doc_tokens >= 1 << _HASH_BITS]
        if len(shared) >= max(math.ceil(threshold * len(doc_tokens)), 1):
            parity = np.packbits(
                np.bincount(shared % _PARITY_BITS, minlength=_PARITY_BITS) & 1
            )
            rows.append((xxh3_128_digest(shingles), np.sort(shared), parity.tobytes()))
        else:
            rows.append((None, None, None))
    set_keys, shared_sets, parities = zip(*rows)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array(set_keys, pa.binary()),
            "shared": pa.array(shared_sets, pa.list_(pa.int64())),
            "parity": pa.array(parities, pa.binary()),
        }
    )

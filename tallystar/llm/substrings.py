"""Deduplicate passages across the corpus, using a count-min sketch as a prefilter.

1. Build a sketch of the word windows in each block of documents, then sum the sketches to estimate window counts.
   A count-min sketch never underestimates, so no duplicate is missed.
2. Group only the candidate duplicates exactly, by a 96-bit fingerprint, to find each one's first occurrence.
3. Remove the words covered by all other occurrences.

The sketch is sharded, so it scales with the corpus at a constant error rate and is never collected on one node. It
uses a blocked layout: 32 bits of a window's hash select one line of its shard and one counter per row in that line.
Per-block sketches are sparse, so they are shuffled as lists of these addresses and their counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallystar.llm.buffers import enumerate_segments, lengths_to_offsets
from tallystar.llm.runtime import materialize_to_parquet
from tallystar.llm.words import is_run_start, hash_windows, find_word_bounds, hash_words

_SKETCH_ROWS = 4
_COUNTER_BITS = 3
_LINE_BITS = 32 - _SKETCH_ROWS * _COUNTER_BITS
_RESULT_SCHEMA = "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset, and are detected on the original input. Returns each
    row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` ranges of word indices.
    Words are removed along with their trailing whitespace; all other formatting is preserved.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Null ids sort last. Occurrences
    with the same id and start offset tie, so duplicate rows get identical results. An empty table returns no rows.
    """
    corpus = BlockedCorpus(docs, block_bytes)
    estimates = corpus.consult(
        partial(_sketch_windows, size=window), [np.uint32, np.uint8], estimate_counts
    )
    estimates = materialize_to_parquet(estimates, "window-estimates")
    dtypes = [np.uint64, np.uint32, np.int64, np.int32]
    duplicate_flags = corpus.consult(
        partial(_find_duplicate_candidates, size=window),
        dtypes,
        _has_earlier_occurrence,
        [estimates],
    )
    result = corpus.scan(
        partial(_remove_duplicate_spans, size=window),
        _RESULT_SCHEMA,
        [estimates, duplicate_flags],
    )
    return result.withColumn("text", col("text").cast("string"))


def estimate_counts(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches into one count-min sketch shard and return each address's estimate, capped at 2."""
    line_offsets = addresses >> _SKETCH_ROWS * _COUNTER_BITS << _COUNTER_BITS
    estimates = np.full(len(addresses), 2, np.uint32)
    for row in range(_SKETCH_ROWS):
        cells = (
            line_offsets | (addresses >> row * _COUNTER_BITS) % (1 << _COUNTER_BITS)
        ).astype(np.intp)
        counters = np.zeros(1 << _LINE_BITS + _COUNTER_BITS, np.uint32)
        np.add.at(counters, cells, counts.astype(np.uint32))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


class _WindowIndex:
    """Index of a block's windows, grouped by fingerprint, with distinct windows sorted by ascending ``key``."""

    def __init__(self, block: Block, size: int) -> None:
        word_hashes = [hash_words(text) for text in block.texts]
        self.n_words = np.array([len(hashes) for hashes in word_hashes])
        self.per_document = np.maximum(self.n_words - size + 1, 0)
        keys, checks = (
            np.concatenate([hash_windows(hashes, size, seed) for hashes in word_hashes])
            for seed in (0, 1)
        )
        self._order = np.argsort(keys)
        keys = keys[self._order]
        checks = (checks[self._order] >> 32).astype(np.uint32)
        group_starts = np.flatnonzero(is_run_start(keys, checks))
        self.key = keys[group_starts]
        self.check = checks[group_starts]
        self.count = np.diff(group_starts, append=len(keys))

        doc_ids, ranks = np.unique(
            block.doc_ids.fill_null(np.iinfo(np.int64).max), return_inverse=True
        )
        rows, starts = enumerate_segments(self.per_document)
        self._places = (ranks[rows] << 32 | starts)[self._order]
        self._first_places = np.minimum.reduceat(self._places, group_starts)
        self.first_doc, self.first_start = doc_ids[
            self._first_places >> 32
        ], self._first_places.astype(np.int32)

    def repeats(self, seen_in_other_block: np.ndarray) -> np.ndarray:
        """Return a mask, in text order, of the windows with an earlier occurrence in this or another block."""
        is_duplicate = np.empty(len(self._order), bool)
        is_duplicate[self._order] = self._places > np.repeat(
            np.where(seen_in_other_block, -1, self._first_places), self.count
        )
        return is_duplicate


def _sketch_windows(block: Block, size: int) -> pa.Table:
    windows = _WindowIndex(block, size)
    return block.ask(
        windows.key,
        windows.key.astype(np.uint32),
        np.minimum(windows.count, 2).astype(np.uint8),
    )


def _find_duplicate_candidates(block: Block, size: int) -> pa.Table:
    """Emit the block's first occurrence of each window with an estimated count above 1."""
    windows = _WindowIndex(block, size)
    is_candidate = block.answer_to(0, len(windows.key)) > 1
    candidate_cols = [
        column[is_candidate]
        for column in (
            windows.key,
            windows.check,
            windows.first_doc,
            windows.first_start,
        )
    ]
    return block.ask(candidate_cols[0], *candidate_cols)


def _has_earlier_occurrence(
    keys: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    order = np.lexsort((starts, doc_ids, checks, keys))
    is_group_start = is_run_start(keys[order], checks[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return (doc_ids != doc_ids[first_indices]) | (starts != starts[first_indices])


def _remove_duplicate_spans(block: Block, size: int) -> pa.Table:
    windows = _WindowIndex(block, size)
    seen_in_other_block = block.answer_to(0, len(windows.key)) > 1
    seen_in_other_block[np.flatnonzero(seen_in_other_block)] = block.answer_to(
        1, seen_in_other_block.sum()
    )
    duplicate_masks = np.split(
        windows.repeats(seen_in_other_block),
        lengths_to_offsets(windows.per_document)[1:-1],
    )
    removed = [_merge_windows(np.flatnonzero(mask), size) for mask in duplicate_masks]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pa.array(
                map(_remove_word_spans, block.texts, removed), pa.binary()
            ),
            "n_words": windows.n_words,
            "n_removed": pa.array(
                [sum(end - start for start, end in spans) for spans in removed],
                pa.int64(),
            ),
            "removed": pa.array(removed, _SPANS_TYPE),
        }
    )


def _merge_windows(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > size)
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + size).tolist(),
        )
    )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    bounds = [
        0,
        *np.append(find_word_bounds(text)[0], len(text))[np.ravel(spans)],
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

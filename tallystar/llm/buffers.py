"""Vectorized conversions between Arrow columns and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time. Kept small because intermediate arrays are many times larger.
_SLICE_BYTES = 1 << 20


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Cast ``texts`` to binary, replacing nulls with empty byte strings."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    values = texts.cast(pa.large_binary())
    return values.fill_null(b"") if values.null_count else values


def flatten(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of ``values`` and its zero-based offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    byte_offsets = np.ascontiguousarray(
        offsets if data.itemsize == 1 else offsets * data.itemsize, np.int64
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment ``lengths``."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def iter_row_ranges(offsets: np.ndarray, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of about ``size``. Any excess is smaller than the slice's last row."""
    start_rows = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return (
        slice(*bounds) for bounds in pairwise([*start_rows.tolist(), len(offsets) - 1])
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.LargeBinaryArray]]:
    """Yield a task's document ids and texts in slices of about ``_SLICE_BYTES``."""
    for batch in batches:
        texts = encode_utf8(batch["text"])
        for rows in iter_row_ranges(flatten(texts)[1]):
            yield batch["doc_id"][rows], texts[rows]

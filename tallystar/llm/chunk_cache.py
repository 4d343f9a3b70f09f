"""Tokenization cache that avoids re-encoding repeated words.

In most vocabularies, no token spans a word and the space, line break, comma or full stop after it. Texts can then
be split at those boundaries into chunks that encode independently and recur frequently across a corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallystar.llm.buffers import to_binary_array, flatten, lengths_to_offsets

_CACHE_BYTES = 56 << 20
_SLOTS = 1 << 22
_CHUNK_BATCH_SIZE = 1024
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def decode_utf8(data: bytes) -> str:
    """Decode ``data`` as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Locate each comma or full stop after an ASCII letter, and each space or line feed after a visible character.

    In UTF-8, non-ASCII whitespace and U+2581 have lead byte C2 (two bytes) or E1 to E3 (three bytes), so all
    characters with those lead bytes are treated as not visible.
    """
    ends = np.flatnonzero(data[3:] <= ord(".")) + 3
    curr = data[ends]
    prev = data[ends - 1]
    lead = data[ends - 3]
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    after_visible = (
        (prev > 0x20) & (data[ends - 2] != 0xC2) & ((lead < 0xE1) | (lead > 0xE3))
    )
    return ends[
        after_letter & ((curr == ord(",")) | (curr == ord(".")))
        | after_visible & ((curr == 0x20) | (curr == 0x0A))
    ]


class _ByteStringPool:
    """Append-only pool of byte strings, indexed by insertion order and backed by buffers that grow in place."""

    def __init__(self) -> None:
        self.data = bytearray()
        self.offsets = array("i", [0, 0])

    def add(self, values: pa.LargeBinaryArray) -> None:
        data, offsets = flatten(values)
        self.offsets.frombytes(
            (offsets[1:] + len(self.data)).astype(np.int32).tobytes()
        )
        self.data += data.data

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )


class ChunkCache:
    """Encodes texts through a size-bounded cache, calling ``encode_chunk`` only on cache misses.

    The cache is direct-mapped: a chunk hashes to a slot holding the latest entry stored there, which is compared in
    full to detect collisions. If ``by_word`` is false, each text is a single chunk, which is safe for any vocabulary.
    """

    def __init__(
        self, encode_chunk: Callable[[str], list[int]], by_word: bool, largest_id: int
    ) -> None:
        self._encode_chunk = encode_chunk
        self._by_word = by_word
        self._id_type = np.min_scalar_type(largest_id)
        self._forget()

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten(self._look_up(chunks.dictionary).take(chunks.indices))
        return (
            ids.view(self._id_type).astype(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // self._id_type.itemsize,
        )

    def _forget(self) -> None:
        self._slots, self._known, self._packed = (
            np.zeros(_SLOTS, np.int32),
            _ByteStringPool(),
            _ByteStringPool(),
        )

    def _look_up(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of the distinct ``chunks``, encoding and caching any misses."""
        if (
            len(self._known.data)
            + len(self._packed.data)
            + 8 * len(self._known.offsets)
            > _CACHE_BYTES
        ):
            self._forget()
        slots = (
            np.fromiter(
                map(xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)), np.uint64
            )
            % _SLOTS
        )
        pool_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._known.take(pool_indices), chunks))
        for batch in np.array_split(misses, len(misses) // _CHUNK_BATCH_SIZE + 1):
            new_chunks = chunks.take(batch)
            start_idx = len(self._known.offsets) - 1
            self._packed.add(self._pack(new_chunks))
            self._known.add(new_chunks)
            self._slots[slots[batch]] = pool_indices[batch] = start_idx + np.arange(
                len(batch)
            )
        return self._packed.take(pool_indices)

    def _pack(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        encoded = [
            self._encode_chunk(decode_utf8(chunk))
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), self._id_type),
            lengths_to_offsets(list(map(len, encoded))),
        )

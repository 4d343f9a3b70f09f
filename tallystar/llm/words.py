"""Word and n-gram hashing. A word is a sequence of bytes delimited by ASCII whitespace."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``size`` word hashes. Each ``seed`` gives an independent hash."""
    return (
        np.correlate(word_hashes, _hash_multipliers(size, seed))
        if len(word_hashes) >= size
        else word_hashes[:0]
    )


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in ``text``."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


@cache
def _hash_multipliers(size: int, seed: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(str(position), seed) | 1 for position in range(size)],
        np.uint64,
    )

"""Left-to-right byte-pair encoding (BPE) tokenization with backtracking.

BPE repeatedly merges the highest-scoring adjacent pair (leftmost on ties) until no merge applies. A token sequence
is the BPE encoding of its text if and only if every adjacent pair re-encodes to the same two tokens in isolation.
At most one valid sequence therefore ends at any position, so a failed position never needs to be retried.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 16


class Segmenter:
    """BPE tokenizer driven by merge ``scores``. Each out-of-vocabulary character becomes its own token."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )
        reachable = {piece for piece in scores if self.merge(piece) == [piece]}.union(
            *scores
        )
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text by applying BPE merges directly to its characters."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            best_idx = pair_scores.index(best_score)
            parts[best_idx] += parts.pop(best_idx + 1)
            del pair_scores[best_idx]
            for i in range(max(best_idx - 1, 0), min(best_idx + 1, len(pair_scores))):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts

    def split(self, text: str) -> list[str]:
        """Tokenize a text of any length in linear time."""
        longest_match = [*text, None]
        for last_idx, piece in self._automaton.iter(text):
            longest_match[last_idx + 1 - len(piece)] = piece
        failed_bitmap = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        position, candidate = 0, longest_match[0]
        while position < len(text):
            if candidate is None:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                rejected_piece = pieces.pop()
                position = position - len(rejected_piece)
                candidate = self._shorter.get(rejected_piece)
                continue
            end = position + len(candidate)
            if failed_bitmap[end >> 3] >> (end & 7) & 1 or (
                pieces and not self._compatible(pieces[-1], candidate)
            ):
                candidate = self._shorter.get(candidate)
            else:
                pieces.append(candidate)
                position, candidate = end, longest_match[end]
        return pieces

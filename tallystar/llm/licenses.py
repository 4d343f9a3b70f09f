"""Detect license texts and notices in documents, even when reworded, rewrapped or commented out.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints from each template's word trigrams.
Every trigram of a document is looked up in an inverted index of these fingerprints. When enough hits agree on a
template's start offset, a banded local alignment around that offset determines which template words are present.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tallystar.llm.buffers import encode_utf8
from tallystar.llm.license_templates import TEMPLATES, Template
from tallystar.llm.runtime import ship_package
from tallystar.llm.words import hash_windows, find_word_bounds, hash_words

_GRAM_WORDS = 3
_WINNOW_WIDTH = 4
_MIN_FINGERPRINT_SHARE = 0.15
_BAND_MARGIN = 8
_SCREEN_BITS = 22
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# UTF-8 encoded Latin-1 symbols and general punctuation, such as no-break spaces and curly quotes.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.utf8(),
            "category": pa.utf8(),
            "coverage": pa.float64(),
        }
    )
)


class Alignment(NamedTuple):
    """A local alignment: its score, its word span in the text, and a bitmask of the matched template words."""

    score: int = 0
    start: int = 0
    end: int = 0
    matched: int = 0


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` column with all license matches in ``text``, ordered by position.

    Each match has ``start`` and ``end`` offsets in code points, a ``license``, a ``category`` and a ``coverage``:
    the fraction of template words matched in order. Overlapping matches are resolved by highest score, then highest
    coverage, then template order. Null or empty texts have no matches. Rows are processed independently, so
    duplicate rows are preserved and no shuffle is needed.
    """
    templates = tuple(templates)
    template_index(templates)
    ship_package(docs.sparkSession)

    def scan_batch(texts: pa.Array) -> pa.Array:
        index = template_index(templates)
        return pa.array(
            [index.search(text.as_py(), min_coverage) for text in encode_utf8(texts)],
            _MATCHES_TYPE,
        )

    return docs.withColumn(
        "licenses",
        arrow_udf(scan_batch, from_arrow_type(_MATCHES_TYPE))(
            col("text").cast("string")
        ),
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of ``width``, rightmost on ties."""
    windows = sliding_window_view(hashes, width)
    return np.unique(
        np.arange(len(windows)) + width - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best banded local alignment of ``template`` to ``text``.

    Template word ``i`` can only align with text words ``i + low`` through ``i + high``. A match scores 2, and a
    substitution, deletion or insertion scores -1.
    """
    best = empty = Alignment()
    prev_row = [empty] * (high - low + 2)
    for template_pos, word in enumerate(template):
        row = [empty] * len(prev_row)
        for text_pos in range(
            max(template_pos + low, 0), min(template_pos + high + 1, len(text))
        ):
            diagonal = text_pos - template_pos - low
            score, start, end, matched = prev_row[diagonal]
            if text[text_pos] == word:
                row[diagonal] = Alignment(
                    score + 2,
                    start if score else text_pos,
                    text_pos + 1,
                    matched | 1 << template_pos,
                )
                best = max(best, row[diagonal])
            else:
                score, start, end, matched = max(
                    prev_row[diagonal], prev_row[diagonal + 1], row[diagonal - 1]
                )
                row[diagonal] = (
                    Alignment(score - 1, start, end, matched) if score > 1 else empty
                )
        prev_row = row
    return best


class _TemplateEntry(NamedTuple):
    template: Template
    words: list[int]
    required: list[int]
    fingerprints: int


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._entries: list[_TemplateEntry] = []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._screen = np.zeros(1 << _SCREEN_BITS, bool)
        for template_id, template in enumerate(templates):
            parts = [
                hash_words(_normalize_text(part.encode()))
                for part in re.split("[{}]", template.text)
            ]
            words = np.concatenate(parts)
            ngrams = hash_windows(words, _GRAM_WORDS)
            if not len(ngrams):
                raise ValueError(
                    f"a template of {template.license} has fewer than {_GRAM_WORDS} words"
                )
            # Use a narrower window for short notices, which have too few n-grams to discard any.
            positions = winnow(ngrams, min(_WINNOW_WIDTH, 1 + len(ngrams) // 16))
            for pos in positions.tolist():
                self._postings[int(ngrams[pos])].append((template_id, pos))
            self._screen[ngrams[positions] >> 64 - _SCREEN_BITS] = True
            in_braces = np.repeat(
                np.arange(len(parts)) % 2, [len(part) for part in parts]
            )
            self._entries.append(
                _TemplateEntry(
                    template,
                    words.tolist(),
                    np.flatnonzero(in_braces).tolist(),
                    len(positions),
                )
            )

    def search(
        self, text: bytes, min_coverage: float
    ) -> list[tuple[int, int, str, str, float]]:
        """Return the matches in a UTF-8 text as ``(start, end, license, category, coverage)`` tuples."""
        normalized = _normalize_text(text)
        words = hash_words(normalized)
        verified = [
            match
            for template_id, starts in sorted(self._votes(words).items())
            for match in _verify_candidates(
                self._entries[template_id], words, starts, min_coverage
            )
        ]
        if not verified:
            return []
        starts, ends = find_word_bounds(normalized)
        char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        covered, matches = np.zeros(len(words), bool), []
        for alignment, coverage, template in sorted(
            verified, key=lambda match: (-match[0].score, -match[1])
        ):
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                span = char_offsets.searchsorted(
                    [starts[alignment.start], ends[alignment.end - 1]]
                ).tolist()
                matches.append((*span, template.license, template.category, coverage))
        return sorted(matches)

    def _votes(self, words: np.ndarray) -> dict[int, Counter]:
        """Count each template's fingerprint hits by the start offset they imply, in words."""
        ngrams = hash_windows(words, _GRAM_WORDS)
        votes: dict[int, Counter] = defaultdict(Counter)
        for text_pos in np.flatnonzero(
            self._screen[ngrams >> 64 - _SCREEN_BITS]
        ).tolist():
            for template_id, template_pos in self._postings.get(
                int(ngrams[text_pos]), ()
            ):
                votes[template_id][text_pos - template_pos] += 1
        return votes


@lru_cache(maxsize=1)
def template_index(templates: tuple[Template, ...]) -> TemplateIndex:
    """Return the index for ``templates``, cached per process."""
    return TemplateIndex(templates)


def _verify_candidates(
    entry: _TemplateEntry, words: np.ndarray, votes: Counter, min_coverage: float
) -> Iterator[tuple[Alignment, float, Template]]:
    """Align the template around each start offset with enough fingerprint votes and yield the valid matches."""
    max_drift = max(len(entry.words) // 4, 1)
    margin = min(max_drift, _BAND_MARGIN)
    for peak, _ in votes.most_common():
        if peak not in votes:
            continue
        nearby_votes = {
            start: votes.pop(start)
            for start in range(peak - max_drift, peak + max_drift + 1)
            if start in votes
        }
        if sum(nearby_votes.values()) < _MIN_FINGERPRINT_SHARE * entry.fingerprints:
            continue
        low = min(nearby_votes) - margin
        high = max(nearby_votes) + margin
        offset = max(low, 0)
        region = words[offset : high + len(entry.words)].tolist()
        if not all(entry.words[pos] in region for pos in entry.required):
            continue
        best = align(entry.words, region, low - offset, high - offset)
        coverage = best.matched.bit_count() / len(entry.words)
        if coverage >= min_coverage and all(
            best.matched >> pos & 1 for pos in entry.required
        ):
            yield best._replace(
                start=best.start + offset, end=best.end + offset
            ), coverage, entry.template


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace punctuation with spaces, preserving byte offsets."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), text)
    return text.translate(_NORMALIZATION_TABLE)

"""Language identification with a byte-level recurrent network.

As in Kocmi and Bojar, "LanideNN" (2017), a text is read in consecutive windows, the network labels every byte
from the context on both sides, and the mean over all bytes gives the document's probabilities.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from tallystar.llm import gru
from tallystar.llm.buffers import (
    enumerate_segments,
    flatten,
    to_list_array,
    iter_row_ranges,
    encode_utf8,
)
from tallystar.llm.runtime import ship_package, with_struct_fields
from tallystar.sources import filesystem
from tallystar.sources.releases import Releases

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_SPANS_SCHEMA = "spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its sorted language labels and network weights."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the model to ``location``, replacing any previous version."""
        content = {
            "languages": self.languages,
            "weights": [param.tolist() for param in self.weights],
        }
        with Releases(spark, location).publish() as release_dir:
            filesystem.write_text(
                spark, f"{release_dir}/network.json", json.dumps(content)
            )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        """Load the latest model saved at ``location``."""
        content = json.loads(
            filesystem.read_text(
                spark, f"{Releases(spark, location).latest()}/network.json"
            )
        )
        weights = gru.Weights(
            *(np.array(param, np.float32) for param in content["weights"])
        )
        return cls(tuple(content["languages"]), weights)


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_per_language: int = 1_000,
    excerpt_chars: int = 512,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_per_language`` rows per language and ``max_examples`` in total, taking ``excerpt_chars``
    characters from anywhere in each text. Rows and offsets are selected by text hash, so the model does not
    depend on ids or partitioning. If no rows are usable, the model has no languages. Inference time is
    proportional to ``units``, the hidden size per direction; the default suits a handful of languages.
    """
    text_hash = xxhash64("text", lit(seed))
    pos = (
        pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        substring("text", pos, excerpt_chars).alias("excerpt"),
        text_hash.alias("draw"),
    )
    # Keep one row per language and hash bucket. This aggregates map-side and avoids skew from common languages.
    bucketed = excerpts.groupBy(
        "lang", pmod("draw", lit(max_per_language)).alias("seat")
    ).agg(min_by("excerpt", "draw").alias("excerpt"))
    ranked = bucketed.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("seat"))
    )
    sampled = ranked.orderBy("rank", "lang").limit(max_examples)
    rows = sampled.select("lang", col("excerpt").cast("binary")).collect()
    return fit(
        sorted({(lang, bytes(excerpt)) for lang, excerpt in rows}), units, steps, seed
    )


def fit(
    examples: list[tuple[str, bytes]], units: int, steps: int, seed: int
) -> LanguageModel:
    """Train on random windows of the sorted ``examples``, sampling languages uniformly."""
    rng = np.random.default_rng(seed)
    languages, first_rows, counts = np.unique(
        [lang for lang, _ in examples], return_index=True, return_counts=True
    )
    data, offsets = flatten(pa.array([text for _, text in examples], pa.large_binary()))

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
        rows = first_rows[labels] + rng.integers(counts[labels])
        starts, ends = offsets[rows], offsets[rows + 1]
        return (
            _extract_byte_windows(
                data,
                rng.integers(starts, np.maximum(starts, ends - _WINDOW_BYTES) + 1),
                ends,
            ),
            labels,
        )

    weights = gru.init_weights(units, max(len(languages), 1), rng)
    if len(languages) > 1:
        gru.train(weights, sample_batch, steps, rate=0.03)
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, with_spans: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    A text that is null or has no letters gets ``und`` with score 0, as does any text if the model has no languages.
    Ties go to the first language in sorted order. Rows are scored independently, so duplicates are preserved and
    there is no shuffle. ``with_spans`` also adds ``spans``: runs of bytes with the same label, as UTF-8 offsets.
    """
    return with_struct_fields(docs, _predict_language(docs, model, with_spans))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the unchanged rows whose text has a letter and whose top language scores at least ``min_score``.

    The default lets bilingual texts pass. If the model has no languages, only texts without letters are dropped.
    """
    valid_docs = docs.filter(_has_letter())
    return (
        valid_docs.filter(_predict_language(docs, model, False)["score"] >= min_score)
        if model.languages
        else valid_docs
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(
    docs: DataFrame, model: LanguageModel, with_spans: bool
) -> Column:
    ship_package(docs.sparkSession)

    def predict(column: pa.Array) -> pa.Array:
        texts = encode_utf8(column)
        return pa.concat_arrays(
            [
                classify(model, texts[rows], with_spans)
                for rows in iter_row_ranges(flatten(texts)[1])
            ]
        )

    schema = "lang_pred string, score double" + (
        f", {_SPANS_SCHEMA}" if with_spans else ""
    )
    input_text = when(
        _has_letter() & lit(bool(model.languages)), col("text").cast("string")
    )
    return arrow_udf(predict, schema)(input_text)


def classify(
    model: LanguageModel, texts: pa.LargeBinaryArray, with_spans: bool = False
) -> pa.StructArray:
    """Predict the language of each text in a batch. Empty texts are undetermined."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    text_idx, window_idx = enumerate_segments(-(-lengths // _WINDOW_BYTES))
    starts = offsets[text_idx] + window_idx * _WINDOW_BYTES
    ends = offsets[text_idx + 1]
    pooled = np.zeros((len(texts), len(model.weights.bias)))
    byte_labels = [np.empty(0, np.int16)]
    for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _extract_byte_windows(data, starts[batch], ends[batch])
        probabilities = gru.predict(model.weights, windows)
        np.add.at(
            pooled, text_idx[batch], probabilities.sum(axis=0, dtype=np.float64).T
        )
        if with_spans:
            byte_labels.append(
                probabilities.argmax(axis=1)
                .T[windows.T != gru.PADDING]
                .astype(np.int16)
            )
    label_names = pa.array([*model.languages, UNDETERMINED])
    fields = {
        "lang_pred": label_names.take(
            np.where(lengths > 0, pooled.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(np.minimum(pooled.max(axis=1) / np.maximum(lengths, 1), 1)),
    }
    if with_spans:
        fields["spans"] = _labels_to_spans(
            np.concatenate(byte_labels), offsets, label_names
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded past the end of its text."""
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )


def _labels_to_spans(
    labels: np.ndarray, offsets: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
    span_offsets = np.searchsorted(bounds, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    fields = [
        bounds[:-1] - text_starts,
        bounds[1:] - text_starts,
        label_names.take(labels[bounds[:-1]]),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]), span_offsets
    )

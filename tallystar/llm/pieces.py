"""Encode and decode a corpus with a SentencePiece BPE model, matching the library's output exactly.

SentencePiece is only used to load the model file. Texts are segmented by :mod:`tallystar.llm.backtracking`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallystar.llm.backtracking import Segmenter
from tallystar.llm.buffers import (
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    iter_row_ranges,
    iter_text_slices,
)
from tallystar.llm.chunk_cache import ChunkCache, decode_utf8, find_word_ends
from tallystar.llm.runtime import select_id_and_text, ship_package

_SPACE = "▁"
_IDS_PER_SLICE = 1 << 20
# Detects models that normalize case, width or whitespace, lack byte fallback, or are not BPE.
_PROBE_TEXT = "  Unbelievably  ﬁne Ａ é\ttokenisations\n2024 \U0001f9ff "


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``ids``, without BOS or EOS tokens.

    Null or empty texts produce no ids, and unknown characters fall back to byte ids. Rows are processed
    independently, so duplicate rows and null ids are preserved and no shuffle is needed. ``round_trip`` adds a
    ``decoded`` column with the ids decoded back to text. The model must use byte fallback, a space prefix and no
    normalization.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_slices(batches):
            codec = model.value.codec
            ids, offsets = codec.encode(texts)
            decoded = {"decoded": codec.decode(ids, offsets)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": to_list_array(ids, offsets), **decoded}
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null arrays are treated as empty and null elements are skipped. Out-of-vocabulary ids decode as the unknown piece.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_ranges(
                batch["ids"].offsets.to_numpy(), _IDS_PER_SLICE
            ):
                ids = batch["ids"][rows]
                offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
                texts = model.value.codec.decode(ids.flatten().to_numpy(), offsets)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ids = "coalesce(array_compact(CAST(ids AS array<int>)), array()) AS ids"
    return encoded.selectExpr("CAST(doc_id AS long) AS doc_id", ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PieceCodec:
    """Batch encoder and decoder for SentencePiece token ids."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self._ids: dict[str, int] = {}
        self._unknown = model.unk_id()
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes([self._byte_ids.index(piece_id)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(_SPACE, " ").encode())
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._segmenter = Segmenter(
            {piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()}
        )
        padded_pieces = np.frombuffer(
            b"".join(b"   " + surfaces[piece_id] for piece_id in self._ids.values()),
            np.uint8,
        )
        piece_ends = np.cumsum(
            [3 + len(surfaces[piece_id]) for piece_id in self._ids.values()]
        )
        can_split_words = np.isin(find_word_ends(padded_pieces), piece_ends).all()
        self._cache = ChunkCache(self._encode_chunk, can_split_words, len(surfaces) - 1)

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and per-text offsets."""
        data, offsets = flatten(texts)
        non_empty = np.diff(offsets) > 0
        return self._cache.encode(
            to_binary_array(
                np.insert(data, offsets[:-1][non_empty], 0x20),
                offsets + lengths_to_offsets(non_empty),
            )
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode the ids between consecutive offsets, stripping the space prefix added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, starts = flatten(self._surfaces.take(ids))
        # Control tokens produce no text, but they terminate any partial UTF-8 sequence of byte pieces.
        control_positions = np.flatnonzero(np.diff(starts) == 0)
        texts = []
        for begin, end in pairwise(offsets):
            bounds = starts[
                [
                    begin,
                    *control_positions[
                        slice(*control_positions.searchsorted([begin, end]))
                    ],
                    end,
                ]
            ]
            text = "".join(
                decode_utf8(data[low:high].tobytes()) for low, high in pairwise(bounds)
            )
            first_non_empty = starts.searchsorted(bounds[0], side="right") - 1
            has_prefix = text.startswith(" ") and ids[first_non_empty] not in (
                self._unknown,
                self._byte_ids[0x20],
            )
            texts.append(text[1:] if has_prefix else text)
        return pa.array(texts, pa.string())

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for piece in self._segmenter.split(chunk.replace(" ", _SPACE)):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


def load_codec(model_bytes: bytes) -> PieceCodec:
    """Build a codec from a serialized model, raising ``ValueError`` if the model is unsupported."""
    model = SentencePieceProcessor(model_proto=model_bytes)
    codec = PieceCodec(model)
    if codec.encode(pa.array([_PROBE_TEXT], pa.large_binary()))[
        0
    ].tolist() != model.encode(_PROBE_TEXT):
        raise ValueError(
            "only BPE models with byte fallback, a space prefix and no normalization are supported"
        )
    return codec


class _SharedModel:
    """A broadcast model. Workers reuse its codec and word cache across tasks, and release both with the broadcast."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model_bytes = model_bytes

    @cached_property
    def codec(self) -> PieceCodec:
        return load_codec(self._model_bytes)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    ship_package(spark)
    model_bytes = Path(path).read_bytes()
    load_codec(model_bytes)
    return spark.sparkContext.broadcast(_SharedModel(model_bytes))

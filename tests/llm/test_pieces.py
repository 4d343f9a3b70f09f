"""Tests that the backtracking encoder and the decoder match the SentencePiece library."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallystar.llm import queries
from tallystar.llm.backtracking import Segmenter
from tallystar.llm.pieces import decode_pieces, encode_pieces, load_codec
from tallystar.llm.runtime import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, read_rows

TEXT_FRAGMENTS = [
    *" \n\r\t,.=-*1é日🙂▁ \x00",
    "    ",
    "the",
    "ing",
    "tion",
    "aa",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path):
    return load_codec(Path(path).read_bytes())


def test_backtracks_when_longest_match_conflicts_with_bpe_merge_order():
    assert Segmenter({"bc": -1, "ab": -2}).split("abc") == ["a", "bc"]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, 0), min_size=1
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_merging_even_with_tied_scores(scores, text):
    segmenter = Segmenter(scores)
    assert segmenter.split(text) == segmenter.merge(text)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.large_binary()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == library.encode(texts)
    assert codec.decode(ids, offsets).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


def test_encoding_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    codec, library
):
    texts = [
        *map(library.id_to_piece, range(library.get_piece_size())),
        *(f"a{' ' * n}b" for n in range(80)),
    ]
    ids, offsets = codec.encode(pa.array(texts, pa.large_binary()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 259, 28705])
        | st.integers(0, 300)
        | st.integers(0, 31_999)
    )
)
def test_decoding_matches_sentencepiece_for_arbitrary_ids(codec, library, ids):
    assert codec.decode(
        np.array(ids, np.int32), np.array([0, len(ids)])
    ).to_pylist() == [library.decode(ids)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, path, library, rows):
    encoded_df = encode_pieces(documents(spark, rows), path)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert sorted_rows(encoded_df) == sorted_rows(expected)
    assert sorted_rows(decode_pieces(encoded_df, path)) == sorted_rows(
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark, path, library):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [272, None, 272]), (3, [-1, 99_999])],
        "doc_id int, ids array<int>",
    )
    assert sorted_rows(decode_pieces(encoded_df, path)) == [
        (1, ""),
        (2, "the the"),
        (3, library.decode([0, 0])),
    ]


def test_job_matches_sentencepiece(spark, generated_dir, library):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in read_rows(generated_dir)
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert sorted_rows(queries.piece_round_trip(spark, generated_dir)) == sorted_rows(
        expected
    )

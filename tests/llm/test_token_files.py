"""Tests that token files store exactly the token IDs produced by the tokenizer."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallystar.llm import chunk_cache, queries, varbyte
from tallystar.llm.runtime import resolve_tokenizer_path
from tallystar.llm.token_files import load_encoder, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return load_encoder(tokenizer.to_str(), False)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_varbyte_byte_layout():
    control, data = varbyte.encode(np.array([1, 0x0203, 0x040506, 0x0708090A, 0xFF]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 255, 0, 0, 0])


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_varbyte_rejects_truncated_stream():
    control, data = varbyte.encode(np.arange(1000))
    with pytest.raises(ValueError):
        varbyte.decode(control, data[:-1], 1000)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(" \n\t,.'sat1éßí×日 \u0085 　\x1c", max_size=25), max_size=4))
def test_splitting_on_word_boundaries_preserves_token_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_binary()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_on_short_latin_strings(tokenizer, encoder):
    texts = [
        "".join(parts)
        for parts in product(
            [" ", "\n", "'", "s", "ll", "É", "7", "$", ".", "the"], repeat=4
        )
    ]
    texts += [f" a{chr(code)}b {chr(code)}" for code in range(0x180)]
    ids, offsets = encoder.encode(pa.array(texts, pa.large_binary()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_chunk_cache_encodes_correctly_at_capacity(tokenizer, monkeypatch):
    monkeypatch.setattr(chunk_cache, "_CACHE_BYTES", 20_000)
    monkeypatch.setattr(chunk_cache, "_SLOTS", 128)
    cache = chunk_cache.ChunkCache(
        lambda chunk: encode_token_ids(tokenizer, chunk),
        by_word=True,
        largest_id=50_256,
    )
    for seed in (1, 2, 1, 3, 2):
        text = " ".join(generate_text(seed, 200))
        assert cache.encode(pa.array([text], pa.large_binary()))[
            0
        ].tolist() == encode_token_ids(tokenizer, text)


@pytest.mark.parametrize("vocabulary", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(shuffling_spark, tmp_path, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    write_token_files(
        documents(shuffling_spark, EDGE_CASE_ROWS), str(tmp_path), path, end_id=70_000
    )
    actual = read_token_files(shuffling_spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in actual) == sorted_rows(expected)
    assert [row.doc_id for row in actual] == [
        -5,
        *range(900, 908),
        907,
        908,
        908,
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()
    counts = Counter(token for _, ids in expected for token in ids)
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


def test_empty_corpus_output_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(queries.BYTE_VOCABULARY),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException):
        write_token_files(*args)


def test_token_files_job_matches_tokenizer(spark, generated_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(generated_dir)):
        ids = np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(queries.token_files(spark, generated_dir)) == sorted_rows(
        expected
    )

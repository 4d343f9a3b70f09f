"""Tests that the corpus pipeline applies every stage and preserves clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallystar.llm.queries import PIECE_VOCABULARY
from tallystar.llm.runtime import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, generate_text

TEXT, NUMBER = pa.utf8(), pa.int64()
SCHEMA = pa.schema(
    {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
        "key": TEXT,
    }
)


def write_tables(data_dir, rows, benchmark_items):
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id else None,
            "n_chars": -1,
        }
        for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(docs, SCHEMA), data_dir / "documents.parquet")
    benchmark_items = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.utf8()),
    }
    pq.write_table(pa.table(benchmark_items), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = " ".join(generate_text(1, 200))
    question = " ".join(generate_text(2, 15))
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, f"{clean_text} more"),
        (4, "1 2 3"),
        (5, f"Q: {question}?"),
    ]
    # The password is a dummy test value.
    rows.append((6, "password=k3Zq9vW2"))
    encoded = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows + EDGE_CASE_ROWS, [question, None])
    ).collect()
    non_blank_rows = {row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()}
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    expected = [
        (doc_id, tokenizer.encode(text))
        for doc_id, text in [(1, clean_text), (6, "password=<SECRET>"), *non_blank_rows]
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in encoded) == sorted_rows(
        expected
    )


def test_n_chars_is_recomputed_only_for_redacted_documents(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, [(1, "plain"), (2, "token=abcdef"), (3, None)], []
    )
    redacted_df = corpus_pipeline.redact_secrets(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted_rows(redacted_df.select("doc_id", "n_chars")) == [
        (1, -1),
        (2, len("token=<SECRET>")),
        (3, -1),
    ]


def test_stages_preserve_schema_of_empty_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert all(result.collect() == [] for result in results)

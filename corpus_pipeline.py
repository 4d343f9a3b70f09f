"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns. Every stage supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from tallystar.llm.decontamination import ContaminationScan
from tallystar.llm.jaccard import drop_near_duplicates
from tallystar.llm.language import filter_by_language_score, train_language_model
from tallystar.llm.pieces import encode_pieces
from tallystar.llm.queries import PIECE_VOCABULARY, read_table
from tallystar.llm.runtime import (
    materialize_with_cleanup,
    materialize_to_parquet,
    temp_column_name,
    resolve_tokenizer_path,
)
from tallystar.llm.secret_scan import SecretScan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the ``lang`` labels."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates (0.8 Jaccard on 5-word shingles), keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    return ContaminationScan(
        docs, read_table(spark, sf_dir, "benchmark")
    ).drop_documents()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    original_hash_col = temp_column_name()
    redacted = SecretScan(docs.withColumn(original_hash_col, xxhash64("text"))).redact()
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256."""
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_VOCABULARY), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, "corpus", run_stages)

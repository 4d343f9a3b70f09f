"""Predefined jobs that run each corpus operator on a full table and return a compact result per row.

``data_dir`` contains the Parquet tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``. Large outputs,
such as token ids and rewritten texts, are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tallystar.llm.decontamination import ContaminationScan
from tallystar.llm.embedding_dedup import find_near_duplicate_vectors
from tallystar.llm.jaccard import similar_groups
from tallystar.llm.language import identify_languages, train_language_model
from tallystar.llm.license_templates import CATEGORIES
from tallystar.llm.licenses import scan_licenses
from tallystar.llm.pieces import encode_pieces
from tallystar.llm.runtime import select_id_and_text, resolve_tokenizer_path
from tallystar.llm.secret_scan import SECRET_TYPES, SecretScan
from tallystar.llm.substrings import remove_repeated_passages
from tallystar.llm.token_files import read_token_files, write_token_files
from tallystar.llm.urls import Rule, apply_rules, classify_urls, train_url_model
from tallystar.workspace import new_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and CRC-32."""
    location = location or new_scratch_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, location, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), END_ID
    )
    tokens_df = read_token_files(spark, location, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 25% excluded from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages that match a rule serve as training labels for the rest."""
    pages = read_table(spark, data_dir, "pages")
    model = train_url_model(
        apply_rules(pages, URL_RULES).selectExpr("url", "verdict = 'block' AS blocked")
    )
    return classify_urls(pages, URL_RULES, model).drop("url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts by kind and status.

    Each source is treated as an owner and each document as a repository. The digest covers the ``certain`` kinds,
    which are always reported. Their spans cover the full match, so an assignment's span starts at its keyword.
    """

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def to_span(finding: Column) -> Column:
        start = when(finding["certain"], finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = array_position(
            lit([secret_type.name for secret_type in SECRET_TYPES]), finding["kind"]
        )
        other_fields = (
            finding[field].alias(field) for field in ("end", "kind", "certain")
        )
        return struct(start.alias("start"), rank.alias("rank"), *other_fields)

    spans = sort_array(transform("findings", to_span))
    certain_spans = F.filter(spans, lambda span: span["certain"])
    report = SecretScan(read_table(spark, data_dir, "documents")).report()
    return report.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
        *(count_findings("status", status) for status in ("live", "example")),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return similar_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = ContaminationScan(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.report().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, most restrictive category, best coverage and ``license:start:end`` spans."""
    matches = col("licenses")
    categories = lit(list(CATEGORIES))
    return scan_licenses(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "license_ids"
        ),
        try_element_at(array_intersect(categories, matches["category"]), lit(-1)).alias(
            "category"
        ),
        array_max(matches["coverage"]).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's links at a cosine similarity of at least 0.9, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the remaining text."""
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    ).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )

"""Detect and remove benchmark contamination in a training corpus, using only native Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII
case, whitespace and punctuation. Each benchmark item yields all its n-grams of ``window`` words, or a single n-gram
if it is shorter. The corpus is broadcast-joined to those n-grams by hash, so only matches are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from tallystar.llm.expressions import merge_spans, replace_spans
from tallystar.llm.runtime import (
    select_id_and_text,
    materialize_with_cleanup,
    rewrite_texts,
    row_key,
    materialize_to_parquet,
)
from tallystar.operators.joins import lookup

BROADCAST_BYTES = 64 << 20

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Java regexes check single characters against a bitmap but ranges sequentially, which is several times slower.
_ESCAPED_SEPARATORS = "".join(rf"\x{ord(character):02X}" for character in _SEPARATORS)
_WORD_PATTERN = f"[^{_ESCAPED_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = (
    rf"\G[{_ESCAPED_SEPARATORS}]*+{_WORD_PATTERN}[{_ESCAPED_SEPARATORS}]*"
)


class ContaminationScan:
    """Matches of ``benchmark`` (``item_id``, ``text``) in ``docs_df``, computed once and materialized.

    Null texts have no words, and an item without words matches nothing. Items with a null id are matched but not
    listed, and duplicate item ids are listed once. Each row is evaluated on its own text, regardless of length, even
    if its id is null or duplicated. If the benchmark is empty, all documents are clean.

    If the benchmark n-grams exceed ``broadcast_bytes``, a salted shuffle join is used instead, with the same result.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        benchmark: DataFrame,
        window: int = 10,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self._docs = docs_df
        self._leaks = materialize_with_cleanup(
            docs_df.sparkSession,
            "leaks",
            lambda: _find_contaminated_spans(
                select_id_and_text(docs_df), benchmark, window, broadcast_bytes
            ),
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (as word offsets) and sorted ``item_ids``."""
        n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        word_counts_df = select_id_and_text(self._docs).select(
            "doc_id", n_words.alias("n_words"), row_key().alias("key")
        )
        return word_counts_df.join(self._leaks, "key", "left").selectExpr(
            "doc_id",
            "n_words",
            "coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def drop_documents(self) -> DataFrame:
        """Return the rows with no benchmark match, unchanged."""
        return self._docs.join(
            self._leaks, row_key() == self._leaks["key"], "left_anti"
        )

    def remove_spans(self) -> DataFrame:
        """Return all rows, with matched words and their trailing separators removed from ``text``."""
        tokens = regexp_extract_all("text", lit(_WORD_WITH_SEPARATORS_PATTERN), 0)
        return rewrite_texts(
            self._docs,
            self._leaks,
            "spans",
            lambda spans: replace_spans(tokens, spans, ""),
        )


def _split_words() -> Column:
    normalized = translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return array_remove(split(normalized, " "), "")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items_df = benchmark.select(
        col("item_id").cast("string"), _split_words().alias("words")
    ).filter("size(words) > 0")
    starts_df = items_df.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS first"
    )
    by_ngram = starts_df.groupBy(F.slice("words", "first", window).alias("sought"))
    return by_ngram.agg(collect_set("item_id").alias("item_ids")).withColumn(
        "hash", xxhash64("sought")
    )


def _find_contaminated_spans(
    docs_df: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    benchmark_ngrams_df = materialize_to_parquet(
        _build_benchmark_ngrams(benchmark, window), "benchmark-windows"
    )
    row_bytes = "aggregate(concat(sought, item_ids), 96L, (bytes, part) -> bytes + octet_length(part) + 16)"
    total_bytes, ngram_lengths = benchmark_ngrams_df.selectExpr(
        f"coalesce(sum({row_bytes}), 0)", "collect_set(size(sought))"
    ).first()
    # The inline generator makes Spark evaluate the key and words once per document rather than once per n-gram.
    tokenized_df = docs_df.select(
        inline(array(struct(row_key().alias("key"), _split_words().alias("words"))))
    )
    doc_ngrams_df = (
        tokenized_df.selectExpr("*", "posexplode(words) AS (start, word)")
        .withColumn("length", explode(lit(ngram_lengths or [window])))
        .selectExpr("key", "start", "slice(words, start + 1, length) AS found")
        .withColumn("hash", xxhash64("found"))
    )
    if total_bytes <= broadcast_bytes:
        candidates_df = doc_ngrams_df.join(broadcast(benchmark_ngrams_df), "hash")
    else:
        candidates_df = lookup(
            doc_ngrams_df, benchmark_ngrams_df, ["hash"], "inner", stored=True
        )
    # A plain equality would become part of the join key, and every probe would have to copy its words.
    matches_df = candidates_df.filter("array_contains(array(sought), found)")
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    spans_df = matches_df.selectExpr(
        "key", "start", "start + size(sought) AS end", "item_ids"
    ).distinct()
    return merge_spans(spans_df, "key", "spans", item_ids)

"""Tests for detecting and removing benchmark contamination, ignoring case and punctuation."""

import random
import re

import pytest

from tallystar.llm.decontamination import BROADCAST_BYTES, ContaminationScan
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force(rows, items, size):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = {}
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - size + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(item_words[start : start + size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for start, ngram in (
            (start, words[start : start + n])
            for start in range(len(words))
            for n in range(1, size + 1)
        ):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_report_matches_brute_force(shuffling_spark, broadcast_bytes):
    rng = random.Random(3)

    def generate_random_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "B, ", "b-", "É ", "é\n", "1_"], k=rng.randint(2, max_words)
            )
        )

    items = [(item_id, generate_random_text(9)) for item_id in range(5, 17)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (3, "a negative"),
        (None, " ".join(generate_text("twice", 8))),
    ]
    items += [
        (4, " ".join(generate_text("long", 60_000)[-7:])),
        (100, " ".join(generate_text("one id", 6) + generate_text("no id", 6))),
    ]
    rows = EDGE_CASE_ROWS + [(doc_id, generate_random_text(40)) for doc_id in range(60)]
    scan = ContaminationScan(
        documents(shuffling_spark, rows),
        benchmark(shuffling_spark, items),
        5,
        broadcast_bytes,
    )
    assert sorted_rows(scan.report().drop("spans")) == sorted_rows(
        brute_force(rows, items, 5)
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "» Intro: ONE, two - three four!\nKeep 🙂 this. One two three"),
        (2, "One two, five."),
        (3, None),
    ]
    docs_df = documents(spark, [*rows, (4, "...one two three")])
    scan = ContaminationScan(
        docs_df, benchmark(spark, [(1, "one two three four")]), window=3
    )
    assert sorted_rows(scan.drop_documents()) == sorted_rows(
        docs_df.filter("doc_id IN (2, 3)")
    )
    cleaned_df = scan.remove_spans()
    assert cleaned_df.columns == docs_df.columns
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "» Intro: Keep 🙂 this. "),
        *rows[1:],
        (4, ""),
    ]


def test_handles_empty_tables(spark):
    assert (
        ContaminationScan(documents(spark, []), benchmark(spark, [(1, "a")]))
        .report()
        .collect()
        == []
    )
    assert sorted_rows(
        ContaminationScan(documents(spark, [(1, "a")]), benchmark(spark, [])).report()
    ) == [(1, 1, 0, [], [])]

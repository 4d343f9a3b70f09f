"""Tests for secret detection, ownership-based classification and redaction. All credentials are dummy values."""

import random
import re
from hashlib import sha256

from tallystar.llm import queries
from tallystar.llm.secret_scan import SecretScan
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, read_rows

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
OWN_KEY = "Zq8Lw3Rt7Yp2Kx9Vm4Hn6Js1Gu5"
MANUAL_KEY = "Wn5Tg2Hs8Kq4Zr7Lp3Xv9Jm6Yu1"


def find_high_confidence_spans(text, group=1):
    spans = [
        (match.start(group), rank, match.end(group), kind)
        for rank, (kind, pattern, min_length) in enumerate(HIGH_CONFIDENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_high_confidence_findings_match_reference_regexes(shuffling_spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWord",
        "api_key'",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9" * 4,
        "ab12cd34ef56",
        "🙂",
        "\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(200)),
    ]
    rows += [
        (None, "token=token = abcdef"),
        (7, rows[-1][1]),
        rows[-1],
        (2000, "0123456789abcdef01234567 " * 5000),
    ]
    report = SecretScan(documents(shuffling_spark, rows)).report().collect()
    actual = [
        (row.doc_id, [(f.kind, f.start, f.end) for f in row.findings if f.certain])
        for row in report
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        (doc_id, f"token={MANUAL_KEY}", f"owner{doc_id % 3}") for doc_id in range(6)
    ]
    rows += [
        (doc_id, f"use {OWN_KEY} here", None) for doc_id in (10, 10, 11, 12, 13, 14)
    ]
    rows += [
        (20, "password: changeme", "a"),
        (21, "db://admin:k7Qz2Lw9@host", "a"),
        (22, "Plain prose.", "a"),
    ]
    report = (
        SecretScan(
            spark.createDataFrame(rows, "doc_id long, text string, source string")
        )
        .report()
        .collect()
    )
    findings_by_id = {
        row.doc_id: [
            (f.kind, f.status, f.n_owners, f.n_repositories) for f in row.findings
        ]
        for row in report
    }
    assert {doc_id: findings_by_id[doc_id] for doc_id in (0, 10, 20, 21, 22)} == {
        0: [("assign", "example", 3, 6)],
        10: [("random", "live", 1, 5)],
        20: [("assign", "weak", 1, 1)],
        21: [("url_password", "live", 1, 1)],
        22: [],
    }


def test_redaction_masks_overlapping_findings_once_and_preserves_other_text(spark):
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{OWN_KEY}\n{MANUAL_KEY}==\n-----END RSA PRIVATE KEY-----"
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f'🙂 token = "{"3f9a" * 8}" and {OWN_KEY}'), (2, pem)],
    )
    redacted_df = SecretScan(docs_df).redact()
    assert redacted_df.columns == docs_df.columns
    masked_rows = [
        (1, '🙂 token = "<SECRET>" and <SECRET>'),
        (2, re.sub("(?s)\n.*\n", "\n<SECRET>\n", pem)),
    ]
    assert sorted_rows(redacted_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_ROWS + masked_rows
    )


def test_handles_empty_table(spark):
    scan = SecretScan(documents(spark, []))
    assert scan.report().collect() == scan.redact().collect() == []


def test_job_matches_reference_regexes(spark, generated_dir):
    expected = []
    for doc_id, spans in (
        (doc_id, find_high_confidence_spans(text, group=0))
        for doc_id, text in read_rows(generated_dir)
    ):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind, _, _ in HIGH_CONFIDENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join("%s:%d:%d" % span for span in spans).encode()
                ).hexdigest(),
            )
        )
    assert sorted_rows(
        row[:5] for row in queries.secret_spans(spark, generated_dir).collect()
    ) == sorted_rows(expected)


def test_job_reports_assignment_span_starting_at_keyword(spark, tmp_path):
    rows = [
        (1, f'🙂 token = "{"3f9a" * 6}" {OWN_KEY}'),
        (2, f"{'0' * 23}api_key:AKIA{'Z9' * 8} token=short"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    high_confidence_spans = [
        "assign:2:35,hex:11:35",
        "hex:0:24,assign:23:51,access:31:51",
    ]
    digests = [sha256(spans.encode()).hexdigest() for spans in high_confidence_spans]
    assert sorted_rows(
        row[:6] for row in queries.secret_spans(spark, str(tmp_path)).collect()
    ) == sorted_rows(
        [
            (1, 1, 0, 1, digests[0], f"{high_confidence_spans[0]},random:37:64"),
            (2, 1, 1, 1, digests[1], high_confidence_spans[1]),
        ]
    )

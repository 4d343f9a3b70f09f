"""Tests for license detection: match spans, coverage and distinguishing similar licenses."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm import queries
from tallystar.llm.license_templates import TEMPLATES, Template
from tallystar.llm.licenses import align, scan_licenses, template_index, winnow
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    generate_text,
    read_rows,
)

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-all-rights-reserved",
}


def search(text):
    return template_index(TEMPLATES).search(text.encode(), 0.75)


def render_template(template):
    return re.sub("[{}]", "", template.text).rstrip("./")


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
def test_winnowing_selects_minimum_hash_in_every_window(hashes):
    selected_positions = winnow(np.array(hashes), 4)
    for start in range(len(hashes) - 3):
        assert min(
            hashes[pos] for pos in selected_positions if start <= pos < start + 4
        ) == min(hashes[start : start + 4])


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12)
)
def test_wide_band_alignment_matches_full_alignment_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        match_score = 2 if template[i] == text[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert align(template, text, -12, 12).score == scores.max()


def test_each_template_matches_only_itself():
    for template in TEMPLATES:
        end = 12 + len(render_template(template))
        assert search(f"Préambule 🙂 {render_template(template)}. Fin") == [
            (12, end, template.license, template.category, 1.0)
        ]


def test_reworded_license_in_comment_has_partial_coverage():
    words = render_template(TEMPLATES[0]).replace('"', "“").split()
    words[20:24], words[100:100] = ["Widget"], generate_text(1, 6)
    del words[60:70]
    text = "".join(
        f"{word}\n * " if i % 9 == 8 else f"{word} " for i, word in enumerate(words)
    )
    [(start, end, license_id, _, coverage)] = search(text)
    assert (license_id, text[start:end]) == (
        "MIT",
        text.rstrip("\n *"),
    ) and 0.88 < coverage < 0.94


def test_ignores_near_misses_and_reports_repeated_matches():
    assert (
        search(
            "Released under the Beer License. The MIT campus. All rights are not reserved."
        )
        == []
    )
    assert search(" ".join(render_template(TEMPLATES[0]).split()[:60])) == []
    assert [match[0] for match in search("All rights reserved. " * 50)] == list(
        range(0, 1050, 21)
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    passage = " ".join(generate_text("long", 60_000)[-40:])
    results = scan_licenses(
        documents(spark, EDGE_CASE_ROWS), [Template("Own", "restricted", passage)]
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in results) == sorted_rows(
        EDGE_CASE_ROWS
    )
    assert [
        (row.doc_id, row.text[match.start : match.end])
        for row in results
        for match in row.licenses
    ] == [(905, passage)]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(
            documents(spark, []), [Template("Short", "restricted", "too short")]
        )


def test_job_finds_exactly_the_notices_in_corpus(spark, generated_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.license_matches(spark, generated_dir).collect()
    }
    for doc_id, text in read_rows(generated_dir):
        assert results_by_id[doc_id].license_ids == ",".join(
            sorted(
                license_id for notice, license_id in NOTICES.items() if notice in text
            )
        )
    assert {row.category for row in results_by_id.values()} == {
        None,
        "permissive",
        "copyleft",
        "restricted",
        "proprietary",
    }

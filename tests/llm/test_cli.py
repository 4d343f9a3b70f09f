"""Tests for the corpus CLI commands, which read and write Parquet so they can be chained."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar.llm.cli import main
from tallystar.llm.pieces import decode_pieces
from tallystar.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from tallystar.llm.runtime import resolve_tokenizer_path
from tallystar.llm.token_files import read_token_files
from tests.llm.corpus import sorted_rows


@pytest.fixture
def table(tmp_path):
    """Provide a function that writes columns to a Parquet file and returns its path."""

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return str(tmp_path / f"{name}.parquet")

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output directory."""

    def run_command(name, input_path, *options):
        assert (
            main([name, "--input", input_path, "--to", str(tmp_path / name), *options])
            == 0
        )
        return str(tmp_path / name)

    return run_command


def test_commands_chain_from_documents_to_token_ids(spark, table, run):
    # The password is a dummy test value.
    texts = [
        "a b c",
        "a b c",
        "x a b c password=k3Zq9vW2",
        "Who won? All rights reserved.",
    ]
    docs_dir = run(
        "dedup-documents",
        table("documents", doc_id=[1, 2, 3, 4], text=texts, source=["s"] * 4),
    )
    docs_dir = run(
        "decontaminate",
        docs_dir,
        "--benchmark",
        table("items", item_id=[1], text=["who won"]),
        "--spans-only",
    )
    docs_dir = run(
        "licenses", run("dedup-passages", run("redact", docs_dir), "--words", "3")
    )
    assert sorted_rows(
        spark.read.parquet(docs_dir).filter("size(licenses) > 0").select("doc_id")
    ) == [(4,)]
    model_path = resolve_tokenizer_path(PIECE_VOCABULARY)
    decoded_df = decode_pieces(
        spark.read.parquet(run("pieces", docs_dir, "--vocabulary", model_path)),
        model_path,
    )
    assert sorted_rows(decoded_df) == [
        (1, "a b c"),
        (3, "x password=<SECRET>"),
        (4, "All rights reserved."),
    ]
    tokens_dir = run(
        "token-files",
        docs_dir,
        "--vocabulary",
        resolve_tokenizer_path(BYTE_VOCABULARY),
        "--end-id",
        "50256",
    )
    assert [row.ids[-1] for row in read_token_files(spark, tokens_dir).collect()] == [
        50256
    ] * 3


def test_saved_language_model_classifies_unseen_documents(spark, table, run):
    # Synthetic languages.
    training_path = table(
        "labelled", text=["kalo mika loka", "жуща дыжу щады"], lang=["aa", "cc"]
    )
    model_dir = run("learn-languages", training_path, "--steps", "30")
    predictions_dir = run(
        "languages",
        table("documents", doc_id=[1, 2, 3], text=["щажу", "milo", None]),
        "--model",
        model_dir,
    )
    assert sorted_rows(
        spark.read.parquet(predictions_dir).select("doc_id", "lang_pred")
    ) == [(1, "cc"), (2, "aa"), (3, "und")]


def test_saved_url_model_applies_when_no_rule_matches(spark, table, run):
    training_urls = [
        f"https://{host}/{page}"
        for host in ("ads.example", "news.test")
        for page in range(30)
    ]
    model_dir = run(
        "learn-urls",
        table(
            "labelled",
            url=training_urls,
            blocked=["ads" in url for url in training_urls],
        ),
    )
    unseen_urls = [
        "https://ads.example/77",
        "https://news.test/77",
        "https://ads.example/about",
    ]
    pages_path = table("pages", page_id=[1, 2, 3], url=unseen_urls)
    verdicts_dir = run(
        "urls", pages_path, "--model", model_dir, "--rule", "allow=example/about"
    )
    assert sorted_rows(
        spark.read.parquet(verdicts_dir).select("page_id", "verdict")
    ) == [(1, "block"), (2, "allow"), (3, "allow")]


def test_existing_output_is_not_overwritten(spark, table, run):
    embeddings_path = table(
        "embeddings", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]
    )
    output_dir = run("dedup-vectors", embeddings_path)
    assert (
        main(
            ["licenses", "--input", table("documents", text=["x"]), "--to", output_dir]
        )
        == 1
    )
    assert sorted_rows(spark.read.parquet(output_dir).select("vec_id", "kept")) == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_rejects_url_rule_without_verdict():
    with pytest.raises(SystemExit):
        main(
            [
                "urls",
                "--input",
                "pages",
                "--to",
                "out",
                "--model",
                "model",
                "--rule",
                "example.org/",
            ]
        )

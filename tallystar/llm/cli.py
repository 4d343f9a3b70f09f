"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallystar.llm.decontamination import ContaminationScan
from tallystar.llm.embedding_dedup import find_near_duplicate_vectors
from tallystar.llm.jaccard import drop_near_duplicates
from tallystar.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tallystar.llm.licenses import scan_licenses
from tallystar.llm.pieces import encode_pieces
from tallystar.llm.secret_scan import SecretScan
from tallystar.llm.substrings import remove_repeated_passages
from tallystar.llm.token_files import write_token_files
from tallystar.llm.urls import Rule, UrlModel, classify_urls, train_url_model
from tallystar.session import get_session


def learn_languages(rows: DataFrame, args: argparse.Namespace) -> None:
    """Fit a language model to the columns text and lang."""
    train_language_model(rows, units=args.units, steps=args.steps).save(
        rows.sparkSession, args.to
    )


def languages(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's likeliest language and its probability."""
    return identify_languages(rows, LanguageModel.load(rows.sparkSession, args.model))


def learn_urls(rows: DataFrame, args: argparse.Namespace) -> None:
    """Fit a URL model to the columns url and blocked."""
    train_url_model(rows).save(rows.sparkSession, args.to)


def urls(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each page, by the rules and else by the model."""
    return classify_urls(rows, args.rule, UrlModel.load(rows.sparkSession, args.model))


def dedup_documents(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(rows, args.words, args.threshold)


def dedup_passages(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the passages that occur earlier in the corpus."""
    return remove_repeated_passages(rows, args.words)


def dedup_vectors(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Group embeddings that point almost the same way, and mark the one to keep."""
    return find_near_duplicate_vectors(rows, args.threshold)


def decontaminate(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold benchmark text, or only cut that text out."""
    found = ContaminationScan(
        rows, rows.sparkSession.read.parquet(args.benchmark), args.words
    )
    return found.remove_spans() if args.spans_only else found.drop_documents()


def redact(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mask the credentials in every document."""
    return SecretScan(rows, args.owner, args.repository).redact()


def licenses(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the license wording that each document holds."""
    return scan_licenses(rows, min_coverage=args.coverage)


def pieces(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode each document with a SentencePiece model."""
    return encode_pieces(rows, args.vocabulary)


def token_files(rows: DataFrame, args: argparse.Namespace) -> None:
    """Write the corpus as compact token files."""
    write_token_files(rows, args.to, args.vocabulary, args.end_id)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an input is missing or the output is there already."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.action(get_session(args.master).read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.to)
    except (FileNotFoundError, AnalysisException) as error:
        print(f"tallystar.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    places = {
        "input": "Parquet table to read",
        "to": "folder to write",
        "model": "folder of a learned model",
        "benchmark": "Parquet table of item_id and text",
        "vocabulary": "tokenizer file",
    }

    def command(
        action: Callable, *paths: str, **defaults: float | str
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for path in ("input", "to", *paths):
            options.add_argument(f"--{path}", required=True, help=places[path])
        for setting, value in defaults.items():
            options.add_argument(
                f"--{setting}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        options.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        return options

    command(learn_languages, units=8, steps=300)
    command(languages, "model")
    command(learn_urls)
    command(urls, "model").add_argument(
        "--rule", type=_rule, action="append", default=[], metavar="VERDICT=HOST/PATH"
    )
    command(dedup_documents, words=5, threshold=0.8)
    command(dedup_passages, words=20)
    command(dedup_vectors, threshold=0.9)
    command(decontaminate, "benchmark", words=10).add_argument(
        "--spans-only", action="store_true"
    )
    command(redact, owner="source", repository="doc_id")
    command(licenses, coverage=0.75)
    command(pieces, "vocabulary")
    command(token_files, "vocabulary").add_argument(
        "--end-id", type=int, required=True, help="ends each document"
    )
    return parser


def _rule(text: str) -> Rule:
    verdict, _, place = text.partition("=")
    host, slash, path = place.partition("/")
    if verdict not in ("allow", "block") or not host:
        raise argparse.ArgumentTypeError(f"{text!r} is not like block=example.org/ads/")
    return Rule(verdict, host.lower(), slash + path)

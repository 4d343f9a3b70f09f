"""Profile sales extracts, load them into a star schema, and report on sales against forecast."""

from __future__ import annotations

import argparse
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import DataQualityError
from tallystar.jobs import discover_jobs
from tallystar.loading.comparison import compare_stars
from tallystar.loading.csv_export import export_csv
from tallystar.loading.full_load import load_json
from tallystar.loading.incremental import merge_lines
from tallystar.loading.publication import PublishedStar
from tallystar.loading.sql_access import run_sql
from tallystar.loading.strict_load import load_strict
from tallystar.plans.audit import build_constraint_report, enforce_constraints
from tallystar.plans.lines import invalid_lines, valid_lines
from tallystar.plans.mart import ATTRIBUTES, StarMart
from tallystar.plans.measures import MEASURES, evaluate_measures
from tallystar.plans.model import REPORT_YEAR, TABLES
from tallystar.plans.slicers import Filters, Selection, slice_tables
from tallystar.profiling.report import profile_extracts
from tallystar.reports.dashboard import get_page_metrics, refresh_dashboard
from tallystar.session import get_session
from tallystar.sources.json_exports import read_forecast, read_sales
from tallystar.sources.releases import Releases, publish_tables
from tallystar.streaming.attainment import start_attainment
from tallystar.streaming.customers import start_customer_upsert
from tallystar.streaming.daily_sales import start_daily_sales
from tallystar.streaming.files import ingest_files
from tallystar.streaming.repeats import start_repeat_monitor
from tallystar.streaming.runtime import await_queries, read_sales_stream
from tallystar.workspace import scratch_scope

_ORDER_LINE_STREAMS = {
    "daily-sales": start_daily_sales,
    "customers": start_customer_upsert,
    "repeats": start_repeat_monitor,
}
_PARSERS = {
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "boolean": lambda text: bool(("false", "true").index(text)),
}


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star from the two JSON exports, and show each year's totals and the closing checks."""
    options = {
        "deduplicate": args.deduplicate,
        "month_first_only": args.month_first_only,
        "csv": not args.no_csv,
        "database": args.database,
    }
    if args.strict:
        with scratch_scope(spark):
            load_strict(*_read_exports(spark, args), args.star, **options)
    else:
        load_json(spark, args.sales, args.forecast, args.star, args.layout, **options)
    star = PublishedStar.open(spark, args.star)
    star.report("business_reconciliation").orderBy("year").show(args.show)
    return star.report("closing_checks").orderBy("check_name")


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the new lines of a JSON export, which must carry record_no, to the star."""
    with scratch_scope(spark):
        sales = read_sales(spark, args.sales, args.layout, require_record_no=True)
        star = merge_lines(
            valid_lines(sales),
            args.star,
            {"rejected_lines": invalid_lines(sales)},
            args.database,
        )
    return star.manifest()


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Test every constraint on the published star; only shared customer codes are tolerated."""
    report = build_constraint_report(PublishedStar.open(spark, args.star).tables)
    enforce_constraints(report, args.star)
    return report.orderBy("passed", "table_name")


def manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows, columns and stored bytes of each published table."""
    return PublishedStar.open(spark, args.star).manifest()


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a report that was stored with the star, such as source_reconciliation or rejected_lines."""
    return PublishedStar.open(spark, args.star).report(args.name)


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the rows that differ between two published stars, and count them per table."""
    old, new = (
        PublishedStar.open(spark, location).tables for location in (args.old, args.star)
    )
    return compare_stars(old, new, args.to)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of the releases that a later load has replaced, so that they can be retired."""
    for folder in Releases(spark, args.star).superseded():
        print(folder)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published star as CSV, and print the folder."""
    print(export_csv(PublishedStar.open(spark, args.star).tables, args.to))


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the nine published tables."""
    return run_sql(
        slice_tables(PublishedStar.open(spark, args.star).tables, _build_filters(args)),
        args.text,
    )


def measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate measures on the published star, for any grouping and filters."""
    mart = StarMart(PublishedStar.open(spark, args.star).tables)
    return evaluate_measures(
        mart, args.measures, args.by, Selection(_build_filters(args))
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the tables behind the dashboard from the published star, under any setting of the slicers."""
    mart = StarMart(PublishedStar.open(spark, args.star).tables)
    chosen = Selection(
        {"year": [] if args.all_years else [args.year], **_build_filters(args)}
    )
    return get_page_metrics(refresh_dashboard(spark, mart, chosen, args.to))


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the two JSON exports, and write the evidence for each cleaning decision."""
    with scratch_scope(spark):
        return profile_extracts(*_read_exports(spark, args), args.to, args.year)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from an inbox of Parquet order lines, or of JSON files for 'files'."""
    if args.kind == "files":
        ingest_files(spark, args.inbox, args.to, args.every)
    elif args.kind == "attainment":
        forecast = read_forecast(spark, args.forecast, args.layout)
        await_queries(
            *start_attainment(
                read_sales_stream(spark, args.inbox), forecast, args.to, args.every
            )
        )
    else:
        await_queries(
            *_ORDER_LINE_STREAMS[args.kind](
                read_sales_stream(spark, args.inbox), args.to, args.every
            )
        )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of Parquet input tables."""
    return discover_jobs()[args.job](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was refused or could not be found."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    if args.command == "run" and args.job not in discover_jobs():
        parser.error(f"there is no job {args.job!r}; 'tallystar jobs' lists them")
    if args.command == "stream" and args.kind == "attainment" and not args.forecast:
        parser.error("the attainment stream needs --forecast")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    spark = get_session(args.master)
    try:
        result = args.action(spark, args)
    except (DataQualityError, FileNotFoundError, AnalysisException) as error:
        print(f"tallystar: {error}", file=sys.stderr)
        return 1
    if result is not None:
        if args.save:
            result = publish_tables(spark, {"result": result}, args.save)["result"]
        result.show(args.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    places = {
        "sales": "sales export: a JSON file, or a folder of them",
        "forecast": "forecast export: a JSON file, or a folder of them",
        "star": "location of the published star",
        "old": "location of the star to compare it with",
        "to": "location to publish at",
        "inbox": "folder in which input arrives",
        "data": "folder of Parquet input tables",
    }

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=places[path])
        options.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        if action not in (export, stream, superseded):
            options.add_argument(
                "--show", type=int, default=100, help="rows of the result to print"
            )
            options.add_argument(
                "--save", metavar="LOCATION", help="also publish the whole result there"
            )
        if action in (load, merge):
            options.add_argument(
                "--database", help="register the tables in this catalog database"
            )
        if action in (dashboard, profile):
            options.add_argument("--year", type=int, default=REPORT_YEAR)
        if action in (load, merge, profile, stream):
            options.add_argument(
                "--layout",
                choices=["array", "lines"],
                default="array",
                help="of the JSON exports",
            )
        if action in (sql, measure, dashboard):
            options.add_argument(
                "--filter",
                type=_choice,
                action="append",
                default=[],
                metavar="ATTRIBUTE=VALUE",
            )
        return options

    options = command(load, "sales", "forecast", "star")
    options.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load instead of setting rows aside",
    )
    options.add_argument(
        "--deduplicate",
        action="store_true",
        help="load only the first of identical lines",
    )
    options.add_argument(
        "--month-first-only",
        action="store_true",
        help="refuse the load if any date is day-first",
    )
    options.add_argument(
        "--no-csv", action="store_true", help="skip the CSV copy of the tables"
    )
    command(merge, "sales", "star")
    command(audit, "star")
    command(manifest, "star")
    command(report, "star").add_argument("name")
    command(compare, "old", "star", "to")
    command(superseded, "star")
    command(export, "star", "to")
    command(sql, "star").add_argument("text")
    options = command(measure, "star")
    options.add_argument(
        "--measures", nargs="+", choices=MEASURES, default=MEASURES, metavar="MEASURE"
    )
    options.add_argument(
        "--by", nargs="+", choices=sorted(ATTRIBUTES), default=[], metavar="ATTRIBUTE"
    )
    command(dashboard, "star", "to").add_argument(
        "--all-years", action="store_true", help="leave the year open"
    )
    command(profile, "sales", "forecast", "to")
    options = command(stream, "inbox", "to")
    options.add_argument("kind", choices=[*_ORDER_LINE_STREAMS, "attainment", "files"])
    options.add_argument("--forecast", help=places["forecast"])
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(run, "data").add_argument("job")
    commands.add_parser("jobs", help="List the jobs that 'run' takes.")
    return parser


def _read_exports(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_sales(spark, args.sales, args.layout), read_forecast(
        spark, args.forecast, args.layout
    )


def _choice(text: str) -> tuple[str, object]:
    """Turn ``attribute=value`` into the attribute and a value of its type."""
    attribute, equals, value = text.partition("=")
    types = {
        column: data_type
        for table in TABLES.values()
        for column, data_type in table.types.items()
    }
    if not equals or attribute not in ATTRIBUTES.intersection(types):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not ATTRIBUTE=VALUE with an attribute of the star"
        )
    return attribute, _PARSERS.get(types[attribute], str)(value)


def _build_filters(args: argparse.Namespace) -> Filters:
    chosen = defaultdict(list)
    for attribute, value in args.filter:
        chosen[attribute].append(value)
    return dict(chosen)

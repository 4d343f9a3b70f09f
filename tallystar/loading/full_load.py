"""Full load: rebuild the star schema from both extracts using write-audit-publish.

Tables are written to a draft directory and audited there, so readers get exactly the files that
passed. A failed or interrupted load leaves the previous release in place.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.concurrency import run_concurrently
from tallystar.functions.numbers import total
from tallystar.loading import evidence
from tallystar.loading.csv_export import write_star_csv
from tallystar.loading.publication import PublishedStar, write_draft
from tallystar.operators.cleaning import derive_amount
from tallystar.operators.constraints import require_passed
from tallystar.operators.duplicates import deduplicate_with_counts
from tallystar.operators.figures import compare_metrics, compute_metrics
from tallystar.operators.frames import union_all
from tallystar.operators.sizing import repartition_if_small
from tallystar.plans import audit
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.plans.model import REPORT_YEAR
from tallystar.plans.star import build_star
from tallystar.quality.reconciliation import reconcile_totals, compute_raw_totals
from tallystar.sources import extracts, json_exports
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sources.releases import Releases, write_table, write_tables
from tallystar.workspace import (
    checkpoint,
    new_scratch_dir,
    scratch_scope,
    stage,
    get_persistent_dir,
)


def load_star(
    sales: DataFrame,
    forecast: DataFrame,
    location: str,
    *,
    deduplicate: bool = False,
    unique_codes: bool = False,
    month_first_only: bool = False,
    csv: bool = False,
    database: str | None = None,
) -> PublishedStar:
    """Build the star schema from the raw extracts and publish it at ``location``, replacing any previous release.

    Invalid lines, forecast rows with nulls and forecast cells with no match in sales are quarantined in
    reports. Raises :class:`~tallystar.errors.DataQualityError` if a constraint or closing check fails, or if
    any year's source rows, units or sales do not reconcile with the stored, rejected and removed totals.

    ``deduplicate`` keeps only the first of identical lines. ``unique_codes`` fails on customer codes shared by
    multiple keys instead of just reporting them. ``month_first_only`` fails on an export with day-first dates.
    ``csv`` adds a CSV copy of the tables. ``database`` registers them in the catalog for this and later releases.
    """
    spark = sales.sparkSession
    if month_first_only:
        evidence.require_month_first(sales)
    with scratch_scope(spark), Releases(spark, location).publish() as folder:
        lines = valid_lines(sales)
        expected, source_reports, source_totals = run_concurrently(
            spark,
            [
                partial(_build_draft, lines, forecast, folder, deduplicate),
                lambda: write_tables(
                    spark,
                    evidence.build_source_reports(sales, forecast),
                    f"{folder}/reports",
                ),
                lambda: checkpoint(compute_raw_totals(sales)),
            ],
        )
        draft = PublishedStar(spark, [folder])
        sales_summary = audit.summarize_sales_checks(draft.tables["fact_sales"])
        business_report = evidence.business_reconciliation(
            sales_summary, draft.tables["fact_forecast"]
        )
        output_totals = {
            "stored": sales_summary,
            "rejected": compute_raw_totals(source_reports["rejected_lines"]),
        }
        tasks = [
            partial(_audit_draft, draft, expected, sales_summary, unique_codes),
            partial(
                write_table,
                business_report,
                f"{folder}/reports/business_reconciliation",
            ),
        ]
        if deduplicate:
            output_totals["removed"] = draft.report("removed_repeats").selectExpr(
                "year(order_date) AS year",
                "removed_lines AS rows",
                "removed_units AS units",
                "removed_sales AS sales",
            )
            dedup_report = _reconcile_duplicates(lines, draft)
            tasks.append(
                partial(
                    _write_and_check_report,
                    dedup_report,
                    folder,
                    "repeat_reconciliation",
                )
            )
        reconciliation = reconcile_totals(
            source_totals, **output_totals
        ).withColumnRenamed("balanced", "passed")
        tasks.append(
            partial(
                _write_and_check_report, reconciliation, folder, "source_reconciliation"
            )
        )
        if csv:
            tasks.append(partial(write_star_csv, draft.tables, f"{folder}/csv"))
        run_concurrently(spark, tasks)
    draft.update_catalog(database)
    return draft


def load_json(
    spark: SparkSession,
    sales_path: str,
    forecast_path: str,
    location: str,
    layout: json_exports.Layout = "array",
    **options: bool | str | None,
) -> PublishedStar:
    """Run :func:`load_star` on the two JSON exports. A malformed file fails the load before any output is written."""
    with scratch_scope(spark):
        sales, forecast = run_concurrently(
            spark,
            [
                partial(json_exports.read_sales, spark, sales_path, layout),
                partial(json_exports.read_forecast, spark, forecast_path, layout),
            ],
        )
        return load_star(sales, forecast, location, **options)


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    **options: bool | str | None,
) -> PublishedStar:
    """Run :func:`load_star` on a directory of extracts, writing to the shared workspace by default."""
    sales = sales_extract(spark, data_dir)
    forecast = forecast_extract(spark, data_dir)
    return load_star(
        sales, forecast, location or new_scratch_dir(spark, "star"), **options
    )


def open_or_load(
    spark: SparkSession, data_dir: str, location: str | None
) -> PublishedStar:
    """Open the star schema at ``location``, including any merges, or load the extracts if none exists."""
    if location and Releases(spark, location).current():
        return PublishedStar.open(spark, location)
    return load_extracts(spark, data_dir, location)


def star_full_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str = "tallystar",
) -> DataFrame:
    """Run the full load from JSON to CSV and catalog tables, and return the nine closing checks."""
    return _load_through_json(
        spark, data_dir, location, csv=True, database=database
    ).report("closing_checks")


def load_release_reports(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load the star schema from JSON and return the key metrics from its audit reports."""
    return evidence.get_summary_metrics(
        _load_through_json(spark, data_dir, location), year
    )


def star_full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the star schema, replacing any previous or partially written release, and return its manifest.

    The default location is stable across runs with the same ``data_dir`` and ``spark.checkpoint.dir``.
    """
    name = "star-" + hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return load_extracts(
        spark, data_dir, location or get_persistent_dir(spark, name)
    ).manifest()


def star_constraint_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check every declared constraint against the tables at ``location``, running a load first if none exist."""
    return audit.build_constraint_report(open_or_load(spark, data_dir, location).tables)


def star_load_deduplicated(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load with duplicate order lines removed, and return the stored and removed totals by year."""
    star = load_extracts(spark, data_dir, location, deduplicate=True)
    return (
        union_all([star.tables["fact_sales"], star.report("removed_repeats")])
        .groupBy(F.year("order_date").alias("year"))
        .agg(
            count("sales_key").alias("order_lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("sales"),
            total("removed_lines").alias("removed_lines"),
            total("removed_sales").alias("removed_sales"),
            F.max("sales_key").alias("max_sales_key"),
        )
    )


def _load_through_json(
    spark: SparkSession, data_dir: str, location: str | None, **options: bool | str
) -> PublishedStar:
    """Write the extracts as JSON arrays, matching the source system's format, and load those files.

    The files are compressed, since plain JSON is over twenty times the size of the extracts.
    """
    location = location or new_scratch_dir(spark, "star")
    with scratch_scope(spark) as landing_dir:
        sales_path = f"{landing_dir}/sales"
        forecast_path = f"{landing_dir}/forecast"
        sales = repartition_if_small(sales_extract(spark, data_dir), "record_no")
        exports = [
            (sales, (extracts.RECORD_NO, *extracts.SALES_FIELDS), sales_path),
            (
                forecast_extract(spark, data_dir),
                extracts.FORECAST_FIELDS,
                forecast_path,
            ),
        ]
        run_concurrently(
            spark,
            [
                partial(json_exports.write_json_arrays, *args, compressed=True)
                for args in exports
            ],
        )
        return load_json(spark, sales_path, forecast_path, location, **options)


def _audit_draft(
    draft: PublishedStar, expected: DataFrame, survey: DataFrame, unique_codes: bool
) -> None:
    (folder,) = draft.folders
    constraints = write_table(
        audit.build_constraint_report(draft.tables, survey),
        f"{folder}/reports/constraints",
    )
    audit.enforce_constraints(constraints, folder, unique_codes)
    _write_and_check_report(
        audit.closing_checks(draft.tables, expected, constraints, survey),
        folder,
        "closing_checks",
    )


def _build_draft(
    lines: DataFrame, forecast: DataFrame, folder: str, deduplicate: bool
) -> DataFrame:
    """Write the draft tables to ``folder`` and return the control totals for the loaded lines."""
    reports = {}
    if deduplicate:
        deduplicated = deduplicate_with_counts(
            lines.drop("sales_amount", "customer_type"), "record_no"
        )
        lines = derive_amount(stage(deduplicated, "distinct-lines"))
        reports["removed_repeats"] = lines.filter("copies > 1").selectExpr(
            "record_no AS kept_record_no",
            "order_date",
            "copies - 1 AS removed_lines",
            "(copies - 1) * quantity AS removed_units",
            "(copies - 1) * sales_amount AS removed_sales",
        )
    build = build_star(lines, forecast_cells(forecast))
    reports["forecast_orphans"] = build.forecast_orphans
    reports["shared_customer_codes"] = (
        build.tables["dim_customer"]
        .groupBy("customer_code")
        .agg(
            count("*").alias("customer_keys"), F.min("customer_key").alias("lowest_key")
        )
        .filter("customer_keys > 1")
    )
    spark = lines.sparkSession
    _, control_totals = run_concurrently(
        spark,
        [
            partial(write_draft, spark, folder, build.tables, reports),
            lambda: checkpoint(audit.compute_control_totals(build.members)),
        ],
    )
    return control_totals


def _reconcile_duplicates(lines: DataFrame, draft: PublishedStar) -> DataFrame:
    """Reconcile the totals of the valid ``lines`` against the stored lines plus the removed duplicates."""
    metrics = {
        "row_count": "count(*)",
        "quantity": "sum(quantity)",
        "revenue": "sum(sales_amount)",
    }
    return compare_metrics(
        compute_metrics(lines, "expected", **metrics),
        compute_metrics(draft.tables["fact_sales"], "actual", **metrics),
        compute_metrics(
            draft.report("removed_repeats"),
            "actual",
            row_count="sum(removed_lines)",
            quantity="sum(removed_units)",
            revenue="sum(removed_sales)",
        ),
    )


def _write_and_check_report(report: DataFrame, folder: str, name: str) -> None:
    path = f"{folder}/reports/{name}"
    require_passed(write_table(report, path), path)

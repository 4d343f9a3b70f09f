"""Append-only incremental loads into a published star schema. Existing rows and keys are left unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.concurrency import run_concurrently
from tallystar.loading.publication import PublishedStar, write_draft
from tallystar.operators.constraints import require_passed
from tallystar.operators.joins import lookup
from tallystar.operators.numbering import with_blocks
from tallystar.plans import dimensions, facts
from tallystar.plans.audit import build_foreign_key_report
from tallystar.plans.lines import valid_lines
from tallystar.plans.model import GEOGRAPHY_COLUMNS, REPORT_YEAR, Star
from tallystar.plans.star import build_conformed_dimensions
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import Releases
from tallystar.workspace import new_scratch_dir, scratch_scope, stage


def merge_lines(
    lines: DataFrame,
    location: str,
    reports: Mapping[str, DataFrame] | None = None,
    database: str | None = None,
) -> PublishedStar:
    """Append new valid ``lines`` to the star schema at ``location``, creating it if needed.

    Lines are identified by ``record_no``, so rerunning or resuming a merge is idempotent. Existing
    dimension members keep their keys and attributes. All new rows and any ``reports`` are published
    atomically after foreign key validation.

    Lines are not deduplicated by content. Orphaned forecast rows are added to the fact table once their
    year, country and brand exist. Updates ``database`` and the catalog databases registered for the location.
    """
    spark = lines.sparkSession
    releases = Releases(spark, location)
    release_number = releases.last_number() + 1
    existing = PublishedStar(spark, releases.current())
    with scratch_scope(spark):
        lines = _filter_new_lines(with_blocks(lines, "record_no"), existing)
        members = dimensions.collect_members(lines, dimensions.MEMBER_COLUMNS)
        merged = existing
        if not existing.folders or not members["blocks"].isEmpty():
            with releases.publish(increment=True, number=release_number) as folder:
                new_rows = _build_new_rows(lines, members, existing.tables)
                forecast, orphan_reports = _resolve_orphan_forecasts(existing, new_rows)
                write_draft(
                    spark,
                    folder,
                    new_rows | {"fact_forecast": forecast},
                    {**orphan_reports, **(reports or {})},
                )
                merged = PublishedStar(spark, [*existing.folders, folder])
                increment = PublishedStar(spark, [folder])
                require_passed(
                    build_foreign_key_report(increment.tables, merged.tables),
                    "the merge's foreign keys",
                )
    merged.update_catalog(database)
    return merged


def star_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish the sales before ``year``, merge in the rest, and return the sales fact with lineage columns."""
    location = location or new_scratch_dir(spark, "star")
    lines = valid_lines(sales_extract(spark, data_dir))
    merge_lines(lines.filter(F.year("order_date") < year), location)
    star = merge_lines(lines.filter(F.year("order_date") >= year), location)
    product_names = star.tables["dim_product"].select("product_key", "product_name")
    return lookup(star.sales_lineage(), product_names, ["product_key"]).select(
        "sales_key",
        "record_no",
        "load_no",
        "order_date",
        "product_key",
        "product_name",
        "customer_key",
        "geography_key",
        "sales_amount",
    )


def _filter_new_lines(lines: DataFrame, existing: PublishedStar) -> DataFrame:
    """Drop lines that are already loaded.

    The overlap is computed on ``record_no`` alone. It is usually empty, so full rows are not shuffled.
    """
    if not existing.folders:
        return lines
    incoming_keys = stage(lines.select("record_no"), "offered")
    min_record_no, max_record_no = incoming_keys.selectExpr(
        "min(record_no)", "max(record_no)"
    ).first()
    existing_in_range = existing.sales_lineage().filter(
        col("record_no").between(min_record_no, max_record_no)
    )
    loaded_keys = stage(
        incoming_keys.join(existing_in_range, "record_no", "left_semi"), "overlap"
    )
    return lines.join(loaded_keys, "record_no", "left_anti")


def _resolve_orphan_forecasts(
    existing: PublishedStar, new_rows: Star
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return keyed fact rows for forecast orphans whose parents now all exist, and a report of the remaining orphans."""
    forecast_fact = existing.tables["fact_forecast"]
    try:
        orphans = existing.report("forecast_orphans").select(*forecast_fact.columns[1:])
    except FileNotFoundError:
        return forecast_fact.limit(0), {}
    parents = {
        name: existing.tables[name].union(new_rows[name])
        for name in ("dim_year", "dim_country", "dim_brand")
    }
    flagged = stage(facts.flag_forecast_orphans(orphans, parents), "forecast")
    resolved = facts.build_forecast_fact(
        flagged.filter(f"NOT ({facts.IS_ORPHAN})"), forecast_fact.count()
    )
    return resolved, {"forecast_orphans": flagged.filter(facts.IS_ORPHAN)}


def _build_new_rows(
    lines: DataFrame, members: Mapping[str, DataFrame], existing: Star
) -> Star:
    """Build the dimension and sales fact rows to append for ``lines``."""

    def filter_new_members(
        df: DataFrame, table_name: str, join_keys: Sequence[str]
    ) -> DataFrame:
        return lookup(
            df, existing[table_name].select(*join_keys), join_keys, "left_anti"
        )

    def resolve_geography_keys() -> tuple[DataFrame, DataFrame]:
        new_places = filter_new_members(
            members["places"], "dim_geography", GEOGRAPHY_COLUMNS
        )
        new_geography = stage(
            dimensions.build_geography_dimension(
                new_places, existing["dim_geography"].count()
            ),
            "geography",
        )
        all_geography = existing["dim_geography"].unionByName(new_geography)
        return new_geography, facts.lookup_geography_keys(
            lines, members["places"], all_geography
        )

    def build_other_dimensions() -> Star:
        years = members["years"].select("year").union(existing["dim_year"])
        conformed_dimensions = {
            name: filter_new_members(table, name, table.columns[:1])
            for name, table in build_conformed_dimensions(
                {**members, "years": years}
            ).items()
        }
        new_products = filter_new_members(
            members["products"], "dim_product", ["product_key"]
        )
        new_customers = filter_new_members(
            members["customers"], "dim_customer", ["customer_key"]
        )
        return conformed_dimensions | {
            "dim_date": dimensions.build_date_dimension(
                conformed_dimensions["dim_year"]
            ),
            "dim_product": dimensions.build_product_dimension(new_products),
            "dim_customer": dimensions.build_customer_dimension(
                new_customers, existing["dim_customer"]
            ),
        }

    (new_geography, lines_with_geography), sales_keys, other_dimensions = (
        run_concurrently(
            lines.sparkSession,
            [
                resolve_geography_keys,
                lambda: facts.sales_keys(
                    members["blocks"], existing["fact_sales"].count()
                ),
                build_other_dimensions,
            ],
        )
    )
    return other_dimensions | {
        "dim_geography": new_geography,
        "fact_sales": facts.build_fact_from_lines(lines_with_geography, sales_keys),
    }

"""Build the star schema in two passes over the order lines: one for dimensions, one for the sales fact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallystar.concurrency import run_concurrently
from tallystar.operators.numbering import with_blocks
from tallystar.plans import dimensions, facts
from tallystar.plans.model import TABLES, Star
from tallystar.workspace import checkpoint, stage


class StarBuild(NamedTuple):
    """The nine tables, their source dimension members, and the orphaned forecast rows that were excluded."""

    tables: Star
    members: dict[str, DataFrame]
    forecast_orphans: DataFrame


def build_conformed_dimensions(members: Mapping[str, DataFrame]) -> Star:
    """Build the year, brand and country dimensions shared by both fact tables."""
    return {
        "dim_year": dimensions.build_year_dimension(members["years"]),
        "dim_brand": dimensions.build_brand_dimension(members["products"]),
        "dim_country": dimensions.build_country_dimension(members["places"]),
    }


def source_keyed_dimensions(members: Mapping[str, DataFrame]) -> Star:
    """Build the six dimensions that reuse their source keys (all except geography)."""
    conformed = build_conformed_dimensions(members)
    return conformed | {
        "dim_date": dimensions.build_date_dimension(conformed["dim_year"]),
        "dim_product": dimensions.build_product_dimension(members["products"]),
        "dim_customer": dimensions.build_customer_dimension(members["customers"]),
    }


def build_star(lines: DataFrame, cells: DataFrame) -> StarBuild:
    """Build the star schema from valid order ``lines`` and the aggregated forecast in ``cells``.

    Dimensions are derived only from sales, so forecast rows whose year, country or brand is
    missing from sales are excluded from the forecast fact table.
    """
    lines = with_blocks(lines, "record_no")
    members = dimensions.collect_members(
        lines, dimensions.MEMBER_COLUMNS, with_amounts=True
    )

    def build_forecast_and_orphans() -> tuple[DataFrame, DataFrame]:
        flagged_df = checkpoint(
            facts.flag_forecast_orphans(cells, build_conformed_dimensions(members))
        )
        return facts.build_forecast_fact(
            flagged_df.filter(f"NOT ({facts.IS_ORPHAN})")
        ), flagged_df.filter(facts.IS_ORPHAN)

    sales_tables, dimension_tables, (forecast, orphans) = run_concurrently(
        lines.sparkSession,
        [
            partial(_build_sales_tables, lines, members),
            partial(source_keyed_dimensions, members),
            build_forecast_and_orphans,
        ],
    )
    tables = sales_tables | dimension_tables | {"fact_forecast": forecast}
    return StarBuild({name: tables[name] for name in TABLES}, members, orphans)


def build_sales_fact(lines: DataFrame) -> DataFrame:
    """Build only the sales fact table, with ``record_no`` as its last column."""
    lines = with_blocks(lines, "record_no")
    return _build_sales_tables(
        lines, dimensions.collect_members(lines, ["places", "blocks"])
    )["fact_sales"]


def _build_sales_tables(lines: DataFrame, members: Mapping[str, DataFrame]) -> Star:
    def build_and_join_geography() -> tuple[DataFrame, DataFrame]:
        geography = stage(
            dimensions.build_geography_dimension(members["places"]), "geography"
        )
        return geography, facts.lookup_geography_keys(
            lines, members["places"], geography
        )

    (geography, lines_with_geography), sales_keys = run_concurrently(
        lines.sparkSession,
        [build_and_join_geography, partial(facts.sales_keys, members["blocks"])],
    )
    return {
        "dim_geography": geography,
        "fact_sales": facts.build_fact_from_lines(lines_with_geography, sales_keys),
    }

"""Builders for the two fact tables: sales per order line, and forecast per year, country and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.operators.constraints import require_passed
from tallystar.operators.joins import flag_orphans, lookup, measure_join_impact
from tallystar.operators.numbering import PositionIndexer, with_surrogate_key
from tallystar.plans.model import FORECAST_GRAIN, GEOGRAPHY_COLUMNS, TABLES, Star

IS_ORPHAN = "unknown_year OR unknown_country OR unknown_brand"

# The stored fact table also keeps each row's source position, which identifies it in later merges.
_STORED_COLUMNS = (*TABLES["fact_sales"].columns, "record_no")


def lookup_geography_keys(
    lines_df: DataFrame, locations_df: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Return the keys and measures of ``lines_df``, replacing the location columns with ``geography_key``.

    Duplicate or missing locations in the dimension would silently inflate or lose revenue. The
    per-location totals in ``locations_df`` are used to detect this before any line is read, raising
    :class:`~tallystar.errors.DataQualityError`.
    """
    require_passed(
        measure_join_impact(
            locations_df, dim_geography, GEOGRAPHY_COLUMNS, "order_lines"
        ),
        "the geography lookup",
    )
    fact_cols = [
        column for column in (*_STORED_COLUMNS, "block") if column in lines_df.columns
    ]
    counts_df = locations_df.selectExpr(*GEOGRAPHY_COLUMNS, "order_lines AS count")
    keys_df = dim_geography.select(*GEOGRAPHY_COLUMNS, "geography_key")
    return lookup(
        lines_df.select(*fact_cols, *GEOGRAPHY_COLUMNS),
        keys_df,
        GEOGRAPHY_COLUMNS,
        key_counts=counts_df,
    ).drop(*GEOGRAPHY_COLUMNS)


def sales_keys(blocks: DataFrame, after: int = 0) -> PositionIndexer:
    """Use per-block line counts to build an indexer that assigns keys from ``after + 1`` in source order."""
    return PositionIndexer(blocks.selectExpr("block", "order_lines AS count"), after)


def build_fact_from_lines(lines_df: DataFrame, indexer: PositionIndexer) -> DataFrame:
    """Assign ``sales_key`` to lines that have a geography key; return the fact columns followed by ``record_no``."""
    return indexer.assign(lines_df, "record_no", "sales_key").select(*_STORED_COLUMNS)


def build_forecast_fact(forecast_df: DataFrame, after: int = 0) -> DataFrame:
    """Return the forecast rows with surrogate keys from ``after + 1``, ordered by year, country and brand."""
    return with_surrogate_key(
        forecast_df.select(*FORECAST_GRAIN, "forecast_amount"),
        "forecast_key",
        FORECAST_GRAIN,
        after,
    )


def flag_forecast_orphans(forecast_df: DataFrame, star: Star) -> DataFrame:
    """Add ``unknown_year``, ``unknown_country`` and ``unknown_brand`` flags for values missing from each dimension."""
    flagged_df = forecast_df
    for foreign_key in TABLES["fact_forecast"].foreign_keys:
        flag_col = foreign_key.parent.replace("dim_", "unknown_")
        flagged_df = flag_orphans(
            flagged_df, star[foreign_key.parent], [foreign_key.column], flag_col
        )
    return flagged_df.select(
        *forecast_df.columns, "unknown_year", "unknown_country", "unknown_brand"
    )

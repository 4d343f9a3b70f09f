"""Standalone cleaning jobs that split the sales extract into valid and rejected order lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.cleaning import trim_text
from tallystar.operators.profiling import column_equality
from tallystar.plans.lines import invalid_lines, valid_lines
from tallystar.sources.extracts import sales_extract
from tallystar.sources.releases import publish_tables

log = logging.getLogger(__name__)


def colour_check(sales: DataFrame) -> DataFrame:
    """Return a single-row report of how often ``color``, which cleaning drops, duplicates ``subcategory``."""
    column_pair = ("color", "subcategory")
    return column_equality(trim_text(sales.select(*column_pair)), [column_pair])


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines with trimmed text, a parsed date, the sales amount and the customer type.

    Logs whether the dropped ``color`` column matched ``subcategory`` on every row, at warning level
    if it did not.
    """
    sales = sales_extract(spark, data_dir)
    check = colour_check(sales).first()
    log.log(
        logging.INFO if check.identical else logging.WARNING,
        "dropped color, which equalled subcategory on %d of %d rows (on every row: %s)",
        check.equal_rows,
        check.total_rows,
        check.identical,
    )
    return valid_lines(sales)


def rejected_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid order lines with all columns unchanged, and list them with their rejection reasons."""
    tables = {"rejected_lines": invalid_lines(sales_extract(spark, data_dir))}
    return publish_tables(spark, tables, location)["rejected_lines"].select(
        "record_no", "reason", "column_name", "order_date", "quantity", "net_price"
    )

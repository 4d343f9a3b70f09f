"""Export the nine star schema tables for reporting tools that only read CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.concurrency import run_concurrently
from tallystar.operators.joins import lookup
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.plans.model import TABLES, Star
from tallystar.plans.star import build_star
from tallystar.sources.csv_files import read_csv, write_csv
from tallystar.sources.extracts import forecast_extract, sales_extract
from tallystar.sources.releases import Releases
from tallystar.workspace import new_scratch_dir, scratch_scope


def write_star_csv(star: Star, folder: str) -> None:
    """Write each table as CSV to a new subdirectory named after the table."""
    write_tasks = [
        partial(write_csv, star[name].select(*table.columns), f"{folder}/{name}")
        for name, table in reversed(TABLES.items())
    ]
    run_concurrently(star["fact_sales"].sparkSession, write_tasks)


def read_star_csv(spark: SparkSession, folder: str) -> Star:
    """Read the nine exported tables using their declared schemas."""
    return {
        name: read_csv(spark, f"{folder}/{name}", table.schema)
        for name, table in TABLES.items()
    }


def export_csv(star: Star, location: str) -> str:
    """Publish a CSV export at ``location``, replacing any previous one, and return its directory."""
    with Releases(star["fact_sales"].sparkSession, location).publish() as folder:
        write_star_csv(star, folder)
    return folder


def star_csv_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the star schema, then rebuild the order lines from the CSV files to show the round trip is lossless."""
    location = location or new_scratch_dir(spark, "export")
    with scratch_scope(spark):
        lines = valid_lines(sales_extract(spark, data_dir))
        forecast = forecast_cells(forecast_extract(spark, data_dir))
        folder = export_csv(build_star(lines, forecast).tables, location)

    exported = read_star_csv(spark, folder)
    denormalized = fact = exported["fact_sales"]
    for name, join_key, *attributes in (
        ("dim_product", "product_key", "product_name"),
        ("dim_customer", "customer_key", "customer_code", "customer_name"),
        ("dim_geography", "geography_key", "city", "state_province"),
    ):
        dimension = exported[name].select(join_key, *attributes)
        denormalized = lookup(
            denormalized,
            dimension,
            [join_key],
            key_counts=fact.groupBy(join_key).count(),
        )
    return denormalized.selectExpr(
        "sales_key",
        "string(order_date) AS order_date",
        "product_name",
        "customer_code",
        "customer_name",
        "city",
        "state_province",
        "quantity",
        "net_price",
        "sales_amount",
    )

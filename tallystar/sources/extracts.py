"""The mart's input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Field(NamedTuple):
    """A source field's column name, JSON export name and Spark SQL type."""

    column: str
    json_name: str
    data_type: str


# A record's position in the export. The source has no order or line number.
RECORD_NO = Field("record_no", "record_no", "bigint")

# Sales and forecast record fields, in column order.
SALES_FIELDS = (
    Field("order_date", "OrderDate", "string"),
    Field("product_key", "ProductKey", "bigint"),
    Field("product_name", "Product Name", "string"),
    Field("brand", "Brand", "string"),
    Field("category", "Category", "string"),
    Field("subcategory", "Subcategory", "string"),
    Field("color", "Color", "string"),
    Field("customer_key", "CustomerKey", "bigint"),
    Field("customer_code", "Customer Code", "string"),
    Field("customer_name", "Name", "string"),
    Field("education", "Education", "string"),
    Field("occupation", "Occupation", "string"),
    Field("city", "City", "string"),
    Field("state_province", "State", "string"),
    Field("country_region", "CountryRegion", "string"),
    Field("continent", "Continent", "string"),
    Field("quantity", "Quantity", "int"),
    Field("net_price", "Net Price", "decimal(18,4)"),
)
FORECAST_FIELDS = (
    Field("forecast_year", "Year", "int"),
    Field("country_region", "CountryRegion", "string"),
    Field("brand", "Brand", "string"),
    Field("forecast", "Forecast", "decimal(18,4)"),
)

SALES_COLUMNS = tuple(field.column for field in SALES_FIELDS)
FORECAST_COLUMNS = tuple(field.column for field in FORECAST_FIELDS)


def build_schema(fields: Iterable[Field]) -> str:
    """Build a DDL schema string from ``fields``."""
    return ", ".join(f"{field.column} {field.data_type}" for field in fields)


SCHEMAS = {
    "sales_extract": build_schema([RECORD_NO, *SALES_FIELDS]),
    "forecast_extract": build_schema(FORECAST_FIELDS),
    "extract_files": (
        "file_id bigint, file_name string, kind string, delivered_at timestamp_ntz,"
        " json_text string"
    ),
    "colour_words": "colour string",
    "slicer_choices": (
        "view_id bigint, year_list array<int>, country_list array<string>,"
        " state_list array<string>, brand_list array<string>"
    ),
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalised sales extract, which has one raw row per order line."""
    return read_input(spark, data_dir, "sales_extract")


def forecast_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revenue forecast. Rows with the same year, country and brand are additive."""
    return read_input(spark, data_dir, "forecast_extract")

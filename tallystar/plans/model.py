"""Declarative definition of the star schema: nine tables with their keys and constraints.

Filters propagate only along the arrows, so year, brand and country apply to both fact tables::

    fact_forecast <-- dim_year    --> dim_date      --> fact_sales
    fact_forecast <-- dim_brand   --> dim_product   --> fact_sales
    fact_forecast <-- dim_country --> dim_geography --> fact_sales
                                      dim_customer  --> fact_sales
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallystar.functions.customers import BUSINESS, INDIVIDUAL

Star = dict[str, DataFrame]

# City names are not unique, so a location's natural key needs all three columns.
GEOGRAPHY_COLUMNS = ("city", "state_province", "country_region")
PRODUCT_DETAILS = ("product_name", "brand", "category", "subcategory")
CUSTOMER_DETAILS = ("customer_code", "customer_name", "education", "occupation")
FORECAST_GRAIN = ("year", "country_region", "brand")

# The default year for comparing the forecast with actuals; jobs can override it.
REPORT_YEAR = 2009


class ForeignKey(NamedTuple):
    """A column whose values must all exist in the referenced column of a parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    """A table definition in the star schema. Its first column is the primary key."""

    name: str
    schema: str
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    rules: dict[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(definition.split() for definition in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def primary_key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    def definition(self) -> str:
        """Return the table's standard SQL DDL, including the constraints validated on load."""
        clauses = [
            f"{column} {data_type}" + ("" if column in self.optional else " NOT NULL")
            for column, data_type in self.types.items()
        ]
        clauses.append(f"PRIMARY KEY ({self.primary_key})")
        if self.unique:
            clauses.append(f"UNIQUE ({', '.join(self.unique)})")
        clauses += [
            f"CONSTRAINT {name} CHECK ({rule})" for name, rule in self.rules.items()
        ]
        clauses += [
            f"FOREIGN KEY ({key.column}) REFERENCES {key.parent} ({key.parent_column})"
            for key in self.foreign_keys
        ]
        body = ",\n".join(f"    {clause}" for clause in clauses)
        return f"CREATE TABLE {self.name} (\n{body}\n);\n"


_YEAR_FK = ForeignKey("year", "dim_year", "year")
_BRAND_FK = ForeignKey("brand", "dim_brand", "brand")
_COUNTRY_FK = ForeignKey("country_region", "dim_country", "country_region")

_TABLES_IN_DEPENDENCY_ORDER = (
    Table("dim_year", "year int"),
    Table("dim_brand", "brand string"),
    Table("dim_country", "country_region string, continent string"),
    Table(
        "dim_date",
        "date_key int, calendar_date date, year int, quarter int, quarter_name string, "
        "year_quarter string, month_number int, month_name string, month_short string, "
        "month_year string, month_year_sort int, day_name string, day_of_week int, "
        "is_weekend boolean",
        unique=("calendar_date",),
        foreign_keys=(_YEAR_FK,),
    ),
    Table(
        "dim_geography",
        "geography_key bigint, city string, state_province string, country_region string, "
        "continent string",
        unique=GEOGRAPHY_COLUMNS,
        foreign_keys=(_COUNTRY_FK,),
    ),
    Table(
        "dim_product",
        "product_key bigint, product_name string, brand string, category string, "
        "subcategory string",
        foreign_keys=(_BRAND_FK,),
    ),
    Table(
        "dim_customer",
        "customer_key bigint, customer_code string, customer_name string, customer_label string, "
        "customer_type string, education string, occupation string",
        unique=("customer_code",),
        optional=("customer_name",),
        rules={
            "customer_type_accepted": f"customer_type IN ('{INDIVIDUAL}', '{BUSINESS}')"
        },
    ),
    Table(
        "fact_forecast",
        "forecast_key bigint, year int, country_region string, brand string, "
        "forecast_amount decimal(38,4)",
        unique=FORECAST_GRAIN,
        foreign_keys=(_YEAR_FK, _COUNTRY_FK, _BRAND_FK),
    ),
    Table(
        "fact_sales",
        "sales_key bigint, order_date date, product_key bigint, customer_key bigint, "
        "geography_key bigint, quantity int, net_price decimal(18,4), sales_amount decimal(28,4)",
        rules={
            f"{column}_positive": f"{column} > 0"
            for column in ("quantity", "net_price", "sales_amount")
        },
        foreign_keys=(
            ForeignKey("order_date", "dim_date", "calendar_date"),
            ForeignKey("product_key", "dim_product", "product_key"),
            ForeignKey("customer_key", "dim_customer", "customer_key"),
            ForeignKey("geography_key", "dim_geography", "geography_key"),
        ),
    ),
)

TABLES = {table.name: table for table in _TABLES_IN_DEPENDENCY_ORDER}


def generate_schema_ddl() -> str:
    """Return standard SQL DDL for all nine tables, in dependency order."""
    return "\n".join(table.definition() for table in TABLES.values())

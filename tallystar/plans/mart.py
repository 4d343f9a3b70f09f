"""Query sales and forecast by any model attributes, from a published star schema or raw extracts.

Reports use the :class:`Mart` interface, so they run on either source. Order lines are aggregated before
dimension joins, except where that would leave a row per product and customer or location.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallystar.functions.dates import (
    CALENDAR_ATTRIBUTES,
    calendar_attributes,
    period_start,
)
from tallystar.functions.numbers import sum_columns
from tallystar.operators.grouping import get_first_rows, summarise_sets, variants
from tallystar.operators.joins import lookup
from tallystar.operators.sizing import fits_broadcast
from tallystar.plans import dimensions
from tallystar.plans.lines import forecast_cells, valid_lines
from tallystar.plans.model import (
    FORECAST_GRAIN,
    GEOGRAPHY_COLUMNS,
    PRODUCT_DETAILS,
    TABLES,
    Star,
)
from tallystar.plans.slicers import Filters, apply_filters, filter_condition
from tallystar.workspace import stage

ADDITIVE_MEASURES = ("sales", "units", "order_lines")

# The attributes available through each join key, in lookup order.
_ATTRIBUTES_BY_KEY = {
    "product_key": PRODUCT_DETAILS,
    "customer_key": tuple(TABLES["dim_customer"].columns[1:]),
    "geography_key": GEOGRAPHY_COLUMNS,
    "country_region": ("continent",),
}

# Keys other than the product key whose cardinality grows with the data.
_HIGH_CARDINALITY_KEYS = frozenset(["customer_key", "geography_key", "city"])

ATTRIBUTES = frozenset(
    ["product_key", "customer_key", *CALENDAR_ATTRIBUTES]
    + [
        attribute
        for attributes in _ATTRIBUTES_BY_KEY.values()
        for attribute in attributes
    ]
)

# The attributes of the conformed dimensions. The forecast is not available at a finer grain.
FORECAST_ATTRIBUTES = frozenset([*FORECAST_GRAIN, "continent"])


class QuerySpec(NamedTuple):
    """The attributes a sales query groups or filters by, and the filters that bound its scope."""

    attributes: Sequence[str]
    filters: Filters = MappingProxyType({})

    @property
    def wanted(self) -> list[str]:
        if unknown := sorted({*self.attributes, *self.filters} - ATTRIBUTES):
            raise ValueError(
                f"unknown attributes {unknown}; choose from {sorted(ATTRIBUTES)}"
            )
        return [*self.attributes, *self.filters]


class _SalesAggregate(NamedTuple):
    """Additive sales measures by keys and ``period`` start, for the lines matching ``filters``."""

    sales: DataFrame
    period: str
    filters: Filters

    def obstacle(self, query: QuerySpec) -> str | None:
        """Return the reason this aggregate cannot serve the query, or None if it can."""
        requested = query.wanted
        query_filters = query.filters
        if period_start([*requested, self.period]) != self.period:
            return f"a summary by {self.period} is too coarse for {requested}"
        if any(
            name not in query_filters or not set(query_filters[name]) <= set(values)
            for name, values in self.filters.items()
        ):
            return f"a summary holds only the lines within {self.filters}"
        lookups = _plan_lookups(requested, self.sales.columns)
        missing = {*requested, *lookups}.difference(
            CALENDAR_ATTRIBUTES, self.sales.columns, *lookups.values()
        )
        return f"a summary has no {sorted(missing)}" if missing else None


class Mart(ABC):
    """Base class for querying sales and forecast measures."""

    _forecast: DataFrame | None

    @abstractmethod
    def prepare(self, *queries: QuerySpec) -> Summary:
        """Prepare sales for several queries together, each at its own grain."""

    def summarise(
        self, attributes: Iterable[str], filters: Filters | None = None
    ) -> Summary:
        """Read sales once into a summary that serves any query on ``attributes`` within ``filters``."""
        return self.prepare(QuerySpec(list(attributes), filters or {}))

    def sales_by(
        self, attributes: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        """Aggregate sales, units and order lines by ``attributes`` for the lines matching ``filters``."""
        return self.summarise(attributes, filters).sales_by(attributes, filters)

    def forecast_by(
        self, attributes: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        """Return the ``forecast``, grouped and filtered by conformed dimension attributes."""
        filters = filters or {}
        if self._forecast is None:
            raise ValueError("this mart was opened without a forecast")
        if unsupported := sorted({*attributes, *filters} - FORECAST_ATTRIBUTES):
            raise ValueError(f"there is no forecast by {unsupported}")
        forecast_df = self._forecast
        if "continent" in [*attributes, *filters]:
            forecast_df = self.summarise(["continent"]).with_continent(forecast_df)
        grouped = apply_filters(forecast_df, filters).groupBy(*attributes)
        return grouped.agg(F.sum("forecast_amount").alias("forecast"))


@dataclass(eq=False)
class Summary(Mart):
    """Sales at one or more grains, with the dimension table for each key and the aggregated forecast."""

    _cells: Sequence[_SalesAggregate]
    _tables: Mapping[str, DataFrame]
    _calendar: DataFrame
    _forecast: DataFrame | None

    @cached_property
    def years(self) -> range:
        """The range from the first to the last year with sales, ignoring filters."""
        min_year, max_year = self._calendar.selectExpr("min(year)", "max(year)").first()
        return range(0) if min_year is None else range(min_year, max_year + 1)

    def prepare(self, *queries: QuerySpec) -> Summary:
        return self

    def sales_by(
        self, attributes: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        query = QuerySpec(attributes, filters or {})
        errors = [aggregate.obstacle(query) for aggregate in self._cells]
        if all(errors):
            raise ValueError("; ".join(errors))
        sales_df = self._cells[errors.index(None)].sales.withColumns(
            calendar_attributes("order_date", query.wanted)
        )
        enriched_df = self.describe(sales_df, attributes, filters)
        return enriched_df.groupBy(*attributes).agg(*sum_columns(*ADDITIVE_MEASURES))

    def describe(
        self, df: DataFrame, attributes: Iterable[str], filters: Filters | None = None
    ) -> DataFrame:
        """Join dimensions to add any ``attributes`` missing from ``df``, and apply ``filters``."""
        filters = filters or {}
        enriched_df = filtered_df = apply_filters(df, filters)
        for key, columns in _plan_lookups([*attributes, *filters], df.columns).items():
            dimension_df = apply_filters(
                self._tables[key].select(key, *columns), filters
            )
            key_counts = (
                filtered_df.groupBy(key).count() if key in filtered_df.columns else None
            )
            enriched_df = lookup(enriched_df, dimension_df, [key], "inner", key_counts)
        return enriched_df

    def with_continent(self, df: DataFrame) -> DataFrame:
        """Add each country's ``continent``; it is null for countries with no sales."""
        return lookup(
            df,
            self._tables["country_region"].select("country_region", "continent"),
            ["country_region"],
        )


class ExtractMart(Mart):
    """A mart that queries the raw extracts directly, as if their valid lines had been loaded.

    One scan produces the sales, the calendar and only the dimensions a query needs. Unlike a
    published star schema, it retains the forecast for years, countries and brands with no sales.
    """

    _LINE_KEYS = ("product_key", "customer_key", *GEOGRAPHY_COLUMNS)

    def __init__(self, sales: DataFrame, forecast: DataFrame | None = None) -> None:
        self._lines = valid_lines(sales)
        self._forecast = None if forecast is None else forecast_cells(forecast)

    def sales_by(
        self, attributes: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        filters = filters or {}
        requested = QuerySpec(attributes, filters).wanted
        if _plan_lookups(requested, self._LINE_KEYS):
            return super().sales_by(attributes, filters)
        lines = self._lines.withColumns(calendar_attributes("order_date", requested))
        totals = (
            apply_filters(lines, filters)
            .groupBy(*attributes)
            .agg(*dimensions.line_aggregates())
        )
        return totals.drop("record_no")

    def prepare(self, *queries: QuerySpec) -> Summary:
        lines, tables = self._lines, {}
        requested = [attribute for query in queries for attribute in query.wanted]
        if pre_agg_attributes := _get_pre_aggregation_attributes(
            queries, self._LINE_KEYS
        ):
            product_columns = _plan_lookups(requested, self._LINE_KEYS)["product_key"]
            products = _build_dimension(
                "product_key",
                variants(lines, ["product_key", *product_columns], "record_no"),
                product_columns,
            )
            tables["product_key"] = products = stage(products, "products")
            lines = lookup(
                lines.drop(*pre_agg_attributes),
                products.select("product_key", *pre_agg_attributes),
                ["product_key"],
                stored=True,
            )
        available = [*self._LINE_KEYS, *pre_agg_attributes]
        periods = [period_start(query.wanted) for query in queries]
        lines = lines.withColumns(
            calendar_attributes("order_date", ["year", *periods, *requested])
        )

        # The dimensions and calendar need every line, so lines that fail the filters are not dropped.
        # Their grouping keys are set to null instead, which aggregates them into one row per year.
        grouping_sets, column_renames = {}, {}
        for query_id, (query, period) in enumerate(zip(queries, periods)):
            predicate = filter_condition(
                query.filters, [*CALENDAR_ATTRIBUTES, *available]
            )
            source_columns = {"order_date": period} | {
                key: key for key in _get_required_columns(query.wanted, available)
            }
            grouping_columns = {
                f"_{query_id}_{name}": when(predicate, col(source))
                for name, source in source_columns.items()
            }
            lines, grouping_sets[str(query_id)] = lines.withColumns(grouping_columns), [
                "year",
                *grouping_columns,
            ]
            column_renames |= zip(grouping_columns, source_columns)

        lookups = {
            key: columns
            for key, columns in _plan_lookups(requested, available).items()
            if key not in tables
        }
        member_columns = {key: [key, *columns] for key, columns in lookups.items()}
        if "customer_key" in member_columns:
            member_columns["customer_key"] = dimensions.MEMBER_COLUMNS["customers"]
        summaries = summarise_sets(
            lines, grouping_sets | member_columns, dimensions.line_aggregates()
        )
        tables |= {
            key: _build_dimension(key, summaries[key], columns)
            for key, columns in lookups.items()
        }
        aggregates = [
            _SalesAggregate(
                summaries[query_id]
                .withColumnsRenamed(column_renames)
                .filter("order_date IS NOT NULL"),
                period,
                query.filters,
            )
            for query_id, period, query in zip(grouping_sets, periods, queries)
        ]
        return Summary(
            aggregates, tables, summaries["0"].select("year"), self._forecast
        )


class StarMart(Mart):
    """A mart that queries the nine tables of a published star schema."""

    _FACT_KEYS = ("product_key", "customer_key", "geography_key")

    def __init__(self, star: Star) -> None:
        self._star = star
        self._forecast = star["fact_forecast"]
        self._tables = {
            table.primary_key: star[name]
            for name, table in TABLES.items()
            if table.primary_key in _ATTRIBUTES_BY_KEY
        }

    def prepare(self, *queries: QuerySpec) -> Summary:
        return Summary(
            list(map(self._cells_for, queries)),
            self._tables,
            self._star["dim_year"],
            self._forecast,
        )

    def _cells_for(self, query: QuerySpec) -> _SalesAggregate:
        requested, filters = query.wanted, query.filters
        enriched_df = self._star["fact_sales"].withColumns(
            calendar_attributes("order_date", filters)
        )
        fact = apply_filters(enriched_df, filters)
        if years := [year for year in filters.get("year", ()) if year is not None]:
            # The fact table is roughly clustered by date, so a date range lets the scan skip most files.
            date_range = (
                f"make_date({min(years):d}, 1, 1) AND make_date({max(years):d}, 12, 31)"
            )
            fact = fact.filter(f"order_date BETWEEN {date_range}")
        if pre_agg_attributes := _get_pre_aggregation_attributes(
            [query], self._FACT_KEYS
        ):
            products = apply_filters(
                self._tables["product_key"].select("product_key", *pre_agg_attributes),
                filters,
            )
            fact = lookup(fact, products, ["product_key"], "inner")
        available = [*self._FACT_KEYS, *pre_agg_attributes]
        keys = _get_required_columns(requested, available)
        lookups = _plan_lookups(requested, available)
        period = period_start(requested)
        sales = fact.selectExpr(
            "order_date",
            *keys,
            "sales_amount AS sales",
            "quantity AS units",
            "1L AS order_lines",
        )
        if not all(
            fits_broadcast(self._tables[key].select(key, *columns))
            for key, columns in lookups.items()
        ):
            start_date = calendar_attributes("order_date", [period])[period]
            grouped = sales.groupBy(start_date.alias("order_date"), *keys)
            sales = stage(grouped.agg(*sum_columns(*ADDITIVE_MEASURES)), "summary")
        return _SalesAggregate(sales, period, filters)


def _get_pre_aggregation_attributes(
    queries: Iterable[QuerySpec], keys: Sequence[str]
) -> list[str]:
    """Return the product attributes to join before aggregating.

    Few lines share both a product and a customer or location, so grouping by both would barely reduce the row count.
    """
    required = set()
    for query in queries:
        unfiltered_keys = _HIGH_CARDINALITY_KEYS.intersection(
            _get_required_columns(query.wanted, keys)
        ).difference(query.filters)
        if unfiltered_keys and "product_key" not in query.wanted:
            required.update(query.wanted)
    return [attribute for attribute in PRODUCT_DETAILS if attribute in required]


def _plan_lookups(
    requested: Iterable[str], available: Sequence[str]
) -> dict[str, list[str]]:
    """Map each join key needed for the ``requested`` attributes to the columns it provides, in join order."""
    missing = set(requested).difference(available)
    lookups = {}
    for key in reversed(_ATTRIBUTES_BY_KEY):
        if columns := [
            attribute for attribute in _ATTRIBUTES_BY_KEY[key] if attribute in missing
        ]:
            lookups[key] = columns
            missing |= {key}.difference(available)
    return dict(reversed(lookups.items()))


def _get_required_columns(
    requested: Sequence[str], available: Sequence[str]
) -> list[str]:
    """Return the available columns that are requested directly or needed as join keys."""
    required = {*requested, *_plan_lookups(requested, available)}
    return [column for column in available if column in required]


def _build_dimension(
    key: str, members: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Build the minimal dimension for ``attributes``; only customer labels need a duplicate name check."""
    if key != "customer_key":
        return get_first_rows(members, [key], attributes, "record_no")
    if "customer_label" in attributes:
        return dimensions.build_customer_dimension(members)
    return dimensions.fill_missing_details(dimensions.deduplicate_customers(members))

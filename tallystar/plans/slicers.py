"""Filter the model by a single selection of values, or by a table of saved views evaluated together."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from tallystar.operators.joins import lookup
from tallystar.plans.model import TABLES, Star
from tallystar.workspace import stage

# The selected values per attribute. A row must match one of the values for every attribute.
Filters = Mapping[str, Collection[Any]]


def filter_condition(filters: Filters, columns: Collection[str]) -> Column:
    """Build a predicate from the filters that apply to ``columns``."""
    predicates = (
        col(name).isin(list(values))
        for name, values in filters.items()
        if name in columns
    )
    return reduce(and_, predicates, lit(True))


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Apply the filters on columns present in ``df``; if there are none, return ``df`` itself."""
    return (
        df
        if filters.keys().isdisjoint(df.columns)
        else df.filter(filter_condition(filters, df.columns))
    )


def slice_tables(star: Star, filters: Filters) -> Star:
    """Propagate filters through the star schema, from parent to child tables only.

    Each filter applies to the first table with that column. Year, country and brand therefore resolve to
    the conformed dimensions and filter both fact tables, while finer attributes filter only sales.
    """
    pending_filters = dict(filters)
    sliced: Star = {}
    for table in TABLES.values():
        table_filters = {
            column: pending_filters.pop(column)
            for column in table.columns
            if column in pending_filters
        }
        df = apply_filters(star[table.name], table_filters)
        for key in table.foreign_keys:
            if sliced[key.parent] is not star[key.parent]:
                parent_keys = sliced[key.parent].selectExpr(
                    f"{key.parent_column} AS {key.column}"
                )
                key_counts = star[table.name].groupBy(key.column).count()
                df = lookup(
                    df, parent_keys, [key.column], "left_semi", key_counts
                ).select(*df.columns)
        sliced[table.name] = df
    if pending_filters:
        raise ValueError(f"the star has no attribute {sorted(pending_filters)}")
    return sliced


class Selection:
    """A single slicer selection. An attribute with no selected values is not filtered."""

    keys: tuple[str, ...] = ()

    def __init__(self, filters: Filters | None = None) -> None:
        self.common_filters = {
            name: values for name, values in (filters or {}).items() if values
        }
        self.attributes = tuple(self.common_filters)

    def without(self, attribute: str) -> Selection:
        """Return a copy of this selection with the filter on ``attribute`` removed."""
        return Selection({**self.common_filters, attribute: []})

    def settings(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with no columns."""
        return spark.range(1, numPartitions=1).select()

    def count_distinct(
        self, df: DataFrame, by: Sequence[str], column: str, alias: str
    ) -> DataFrame:
        """Count distinct values of ``column`` in the matching rows, grouped ``by`` the given columns."""
        return self.apply(df).groupBy(*by).agg(F.count_distinct(column).alias(alias))

    def apply(self, df: DataFrame, years: range = range(0)) -> DataFrame:
        """Filter ``df`` and add ``one_year``, which is true if exactly one of ``years`` is in scope."""
        years_in_scope = set(years).intersection(self.common_filters.get("year", years))
        filtered_df = apply_filters(df, self.common_filters)
        return filtered_df.withColumn("one_year", lit(len(years_in_scope) == 1))


class SavedViews:
    """A table of slicer selections, one per ``view_id``, evaluated together in a single query plan.

    A null or empty list applies no filter, and a null element matches nothing.
    """

    keys = ("view_id",)
    common_filters: Filters = {}

    _LISTS = {
        "year": "year_list",
        "country_region": "country_list",
        "state_province": "state_list",
        "brand": "brand_list",
    }

    def __init__(
        self, views: DataFrame, ignored_attributes: Collection[str] = ()
    ) -> None:
        self.views = views
        self._lists = {
            name: column
            for name, column in self._LISTS.items()
            if name not in ignored_attributes
        }
        self.attributes = tuple(self._lists)

    def without(self, attribute: str) -> SavedViews:
        """Return a copy of these views with the filter on ``attribute`` removed."""
        return SavedViews(self.views, {attribute, *(self._LISTS.keys() - self._lists)})

    def settings(self, spark: SparkSession) -> DataFrame:
        """Return the ``view_id`` of every saved view."""
        return self.views.select(*self.keys)

    def count_distinct(
        self, df: DataFrame, by: Sequence[str], column: str, alias: str
    ) -> DataFrame:
        """Count distinct values of ``column`` in each view's matching rows, grouped ``by`` the given columns.

        To avoid joining the large input to the views, they are matched against the small set of distinct slicer
        combinations. Each value then collects its view IDs, and values with the same IDs are counted together.
        """
        slicer_key = struct(*self.attributes).alias("_cell")
        matches_df = self.apply(df.select(*self.attributes).distinct())
        views_by_key = matches_df.groupBy(slicer_key).agg(
            collect_list("view_id").alias("_views")
        )
        joined_df = lookup(
            df.select("*", slicer_key),
            stage(views_by_key, "view-grid"),
            ["_cell"],
            "inner",
            stored=True,
        )
        view_ids = expr(
            "sort_array(array_distinct(flatten(collect_set(_views)))) AS _views"
        )
        views_by_value = joined_df.groupBy(*dict.fromkeys([*by, column])).agg(view_ids)
        partial_counts = (
            views_by_value.groupBy(*by, "_views")
            .count()
            .selectExpr("*", "explode(_views) AS view_id")
        )
        return partial_counts.groupBy("view_id", *by).agg(F.sum("count").alias(alias))

    def apply(self, df: DataFrame, years: range = range(0)) -> DataFrame:
        """Return each aggregated row once per matching view, with that view's ``one_year`` flag.

        Views are indexed by the values of one slicer attribute, so a row joins only to views that
        select its value or do not filter on that attribute.
        """
        attribute, list_column = next(iter(self._lists.items()))
        in_calendar = f"year -> year >= {years.start} AND year < {years.stop}"
        index_df = self.views.selectExpr(
            "view_id",
            *self._lists.values(),
            f"""IF(size(year_list) > 0, size(filter(array_distinct(year_list), {in_calendar})),
                   {len(years)}) = 1 AS one_year""",
            f"""explode(IF(size({list_column}) > 0,
                           transform(array_distinct({list_column}), value -> concat('=', value)),
                           array('open'))) AS _entry""",
        )
        probe_df = df.selectExpr(
            "*", f"explode(array('open', concat('=', {attribute}))) AS _entry"
        )
        predicate = " AND ".join(
            f"IF(size({column}) > 0, array_contains({column}, {name}), true)"
            for name, column in self._lists.items()
        )
        matched_df = lookup(probe_df, index_df, ["_entry"], "inner").filter(predicate)
        return matched_df.select("view_id", *df.columns, "one_year")


Slicer = Selection | SavedViews

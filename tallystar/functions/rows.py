"""Generator expressions for reshaping rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a column's expression into every filter on that column. Wrapping it in
    a single-row generator blocks the pushdown, so expensive parsing is not repeated.
    """
    return explode(array(expression))


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that emits one row for each mapping of column names to SQL expressions."""
    structs = (
        "struct("
        + ", ".join(f"{expression} AS {name}" for name, expression in row.items())
        + ")"
        for row in rows
    )
    return expr(f"inline(array({', '.join(structs)}))")

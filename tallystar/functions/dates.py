"""Expressions for parsing M/D/YYYY date strings and deriving calendar attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, regexp_extract, rlike

from tallystar.functions.text import ESCAPED_WHITE_SPACE, quoted

_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DAY_FIRST_PATTERN = r"\A0*(1[3-9]|[2-9][0-9]|[1-9][0-9]{2,})/"
_PADDING_PATTERN = f"[{ESCAPED_WHITE_SPACE}]*"

# Maps each calendar attribute to (coarsest grain at which it is constant, SQL template).
CALENDAR_ATTRIBUTES = {
    "date_key": ("day", "year({0}) * 10000 + month({0}) * 100 + day({0})"),
    "calendar_date": ("day", "{0}"),
    "year": ("year", "year({0})"),
    "quarter": ("quarter", "quarter({0})"),
    "quarter_name": ("quarter", "concat('Q', quarter({0}))"),
    "year_quarter": ("quarter", "concat(year({0}), '-Q', quarter({0}))"),
    "month_number": ("month", "month({0})"),
    "month_name": ("month", "date_format({0}, 'MMMM')"),
    "month_short": ("month", "date_format({0}, 'MMM')"),
    "month_year": ("month", "date_format({0}, 'MMM yyyy')"),
    "month_year_sort": ("month", "year({0}) * 100 + month({0})"),
    "day_name": ("day", "date_format({0}, 'EEEE')"),
    "day_of_week": ("day", "weekday({0}) + 1"),
    "is_weekend": ("day", "weekday({0}) >= 5"),
    "day_start": ("day", "{0}"),
    "month_start": ("month", "trunc({0}, 'month')"),
    "quarter_start": ("quarter", "trunc({0}, 'quarter')"),
    "year_start": ("year", "trunc({0}, 'year')"),
}


def matches_date_format(column: str) -> Column:
    """Check for three slash-separated numbers of 1-2, 1-2 and 4 digits, without validating the date."""
    return rlike(column, lit(_DATE_PATTERN))


def is_day_first(column: str) -> Column:
    """Check whether the string starts with a number greater than 12 followed by a slash."""
    return rlike(column, lit(_DAY_FIRST_PATTERN))


def parse_month_first_date(column: str) -> Column:
    """Parse an M/D/YYYY string as a date, returning null for other formats and invalid dates."""
    quoted_col = quoted(column)
    iso_date_sql = (
        f"concat(substring_index({quoted_col}, '/', -1), '-',"
        f" replace(substring_index({quoted_col}, '/', 2), '/', '-'))"
    )
    return expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_DATE_PATTERN}' AND NOT endswith({quoted_col}, '0000')"
        f" THEN try_cast({iso_date_sql} AS date) END"
    )


def extract_year(column: str) -> Column:
    """Extract the four-digit year after the last slash, ignoring surrounding whitespace, even from invalid dates.

    Nearly all values end in a slash and a year >= 1000. These take a fast path that skips the regex, which costs
    several times as much as reading the values.
    """
    quoted_col = quoted(column)
    fast_path_sql = f"IF(startswith(right({quoted_col}, 5), '/'), try_cast(right({quoted_col}, 4) AS int), NULL)"
    digits = regexp_extract(
        column, rf"/{_PADDING_PATTERN}([0-9]{{4}}){_PADDING_PATTERN}\z", 1
    )
    return coalesce(
        expr(f"IF({fast_path_sql} >= 1000, {fast_path_sql}, NULL)"),
        nullif(digits, lit("")).cast("int"),
    )


def ends_in_year(column: str, year: int) -> Column:
    """Check whether the string ends with a slash and ``year``, ignoring trailing whitespace."""
    return rlike(column, lit(rf"/{year:04d}{_PADDING_PATTERN}\z"))


def calendar_attributes(column: str, attributes: Iterable[str]) -> dict[str, Column]:
    """Derive the requested ``attributes`` from the date in ``column``, ignoring non-calendar attributes."""
    return {
        name: expr(CALENDAR_ATTRIBUTES[name][1].format(quoted(column)))
        for name in attributes
        if name in CALENDAR_ATTRIBUTES
    }


def period_start(attributes: Iterable[str]) -> str:
    """Return the coarsest ``*_start`` attribute from which the given calendar ``attributes`` can be derived."""
    grains = {
        CALENDAR_ATTRIBUTES[name][0]
        for name in attributes
        if name in CALENDAR_ATTRIBUTES
    }
    finest_grain = next(
        (grain for grain in ("day", "month", "quarter") if grain in grains), "year"
    )
    return f"{finest_grain}_start"

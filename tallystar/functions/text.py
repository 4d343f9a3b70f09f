"""Text expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The Unicode White_Space characters, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# WHITE_SPACE as Unicode escapes, valid in both SQL literals and regular expressions.
ESCAPED_WHITE_SPACE = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_at(values: Iterable[str], index_sql: str) -> Column:
    """Return the element of ``values`` at the zero-based index given by a SQL expression."""
    return expr(f"array({', '.join(map(literal, values))})[{index_sql}]")


def trim_whitespace(column: str) -> Column:
    """Trim all leading and trailing whitespace; Spark's ``trim`` removes only plain spaces.

    Nearly all values start and end with visible ASCII. These take a fast path that skips the whitespace
    character search, which would otherwise cost more than reading the values.
    """
    quoted_col = quoted(column)
    last_byte = f"substring(binary({quoted_col}), -1, 1)"
    return expr(
        f"CASE WHEN {quoted_col} >= '!' AND {quoted_col} <= '~'"
        f" AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"
        f" THEN {quoted_col} ELSE btrim({quoted_col}, '{ESCAPED_WHITE_SPACE}') END"
    )


def classify_by_pattern(
    column: str, pattern: str, match_label: str, default_label: str
) -> Column:
    """Return ``match_label`` if the value matches ``pattern``, else ``default_label``. Nulls stay null."""
    quoted_col = quoted(column)
    return expr(
        f"CASE WHEN {quoted_col} RLIKE {literal(pattern)} THEN {literal(match_label)}"
        f" WHEN {quoted_col} IS NOT NULL THEN {literal(default_label)} END"
    )

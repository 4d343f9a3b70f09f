"""Strict parsing of files that contain a single JSON array of records.

By default, Spark's parser accepts a single object as an array, ignores content after the first
value and coerces quoted strings to numbers. Here, any of these marks the whole file as unreadable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit

from tallystar.functions.rows import evaluate_once
from tallystar.functions.text import quoted
from tallystar.sources.extracts import Field

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = f"seal{uuid.uuid4().hex}"


def parse_object(json_col: Column, schema: str) -> Column:
    """Parse JSON into a ``schema`` struct, plus a ``_malformed`` field that is null only if parsing fully succeeds."""
    options = {**STANDARD_JSON, "columnNameOfCorruptRecord": "_malformed"}
    return evaluate_once(from_json(json_col, f"{schema}, _malformed string", options))


def with_json_value(
    df: DataFrame, output_col: str, json_col: str, data_type: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is exactly one ``data_type`` value.

    The input is embedded in a wrapper object that only parses intact if there is no trailing content. The input
    cannot close or spoof the wrapper without knowing the sentinel key, and any injected key shows up in the map.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"content":['), json_col, lit(f'],"{_SENTINEL}":[]}}}}')
    )
    parsed = parse_object(wrapped, f"{_SENTINEL} map<string, array<{data_type}>>")
    content_expr = f"_wrapper.{_SENTINEL}['content']"
    is_intact = f"_wrapper._malformed IS NULL AND map_keys(_wrapper.{_SENTINEL}) = array('content', '{_SENTINEL}')"
    value = expr(
        f"CASE WHEN {is_intact} AND size({content_expr}) = 1 THEN {content_expr}[0] END"
    )
    return (
        df.withColumn("_wrapper", parsed).withColumn(output_col, value).drop("_wrapper")
    )


def parse_arrays(
    files_df: DataFrame, element_type: str, condition: str = "true"
) -> DataFrame:
    """Parse each file's ``json_text`` into a ``records`` array, which is null if the file is unreadable.

    Every ``record`` must be of ``element_type`` and satisfy the SQL ``condition``.
    """
    records = expr(
        f"CASE WHEN forall(records, record -> record IS NOT NULL AND {condition}) THEN records END"
    )
    return with_json_value(
        files_df, "records", "json_text", f"array<{element_type}>"
    ).withColumn("records", records)


def read_entries(files_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode each file into one row per record, or a single row if it is empty or unreadable.

    Other columns of ``files_df`` are preserved. ``readable`` flags whether the file parsed, ``record_pos``
    is the record's 1-based position, and ``json_text`` is retained only for unreadable files.
    """
    passthrough_cols = [
        quoted(column) for column in files_df.columns if column != "json_text"
    ]
    parsed_df = parse_arrays(
        files_df, f"struct<{record_schema(fields)}>", valid_decimals_condition(fields)
    )
    entries_df = parsed_df.selectExpr(
        *passthrough_cols,
        "records IS NOT NULL AS readable",
        "IF(records IS NULL, json_text, NULL) AS json_text",
        "records",
    ).selectExpr(
        *passthrough_cols,
        "readable",
        "json_text",
        "posexplode_outer(records) AS (place, record)",
    )
    return entries_df.selectExpr(
        *passthrough_cols,
        "readable",
        "json_text",
        "place + 1 AS record_pos",
        *record_columns(fields),
    )


def select_records(entries_df: DataFrame) -> DataFrame:
    """Select the parsed records from :func:`read_entries` output."""
    return entries_df.filter("record_pos IS NOT NULL").drop("readable", "json_text")


def select_unreadable_files(entries_df: DataFrame) -> DataFrame:
    """Select the unreadable files and their raw text from :func:`read_entries` output."""
    file_cols = entries_df.columns[: entries_df.columns.index("readable")]
    return entries_df.filter("NOT readable").select(*file_cols, "json_text")


def record_schema(fields: Sequence[Field]) -> str:
    """Build a DDL schema using the JSON field names. Decimals are read as variants to preserve their JSON type."""
    return ", ".join(
        f"{quoted(field.json_name)} {'variant' if _is_decimal(field) else field.data_type}"
        for field in fields
    )


def valid_decimals_condition(fields: Sequence[Field]) -> str:
    """Build a SQL condition that each decimal in ``record`` is missing, null, or a JSON number that fits its type."""
    conditions = [
        f"""({value} IS NULL OR is_variant_null({value})
             OR try_cast(to_json({value}) AS {field.data_type}) IS NOT NULL)"""
        for field in fields
        if _is_decimal(field)
        for value in [f"record.{quoted(field.json_name)}"]
    ]
    return " AND ".join(conditions) or "true"


def record_columns(fields: Sequence[Field]) -> list[str]:
    """Build SQL expressions that flatten a ``record`` struct of :func:`record_schema` into typed columns."""
    return [
        f"try_cast(record.{quoted(field.json_name)} AS {field.data_type}) AS {field.column}"
        for field in fields
    ]


def _is_decimal(field: Field) -> bool:
    return field.data_type.startswith("decimal")

"""Read and write the sales and forecast exports as a file or directory of JSON arrays or, optionally, JSON Lines.

Readers fail on malformed input and stage the records so that the text is parsed only once.
Both layouts are validated equally strictly and are splittable across tasks, regardless of file size.
Files may be compressed, but gzip files are not splittable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tallystar.errors import DataQualityError
from tallystar.functions.text import literal, quoted
from tallystar.operators.frames import create_labels_df
from tallystar.operators.joins import lookup
from tallystar.operators.numbering import with_running_totals
from tallystar.operators.sizing import count_input_files
from tallystar.sources import json_arrays
from tallystar.sources.extracts import FORECAST_FIELDS, RECORD_NO, SALES_FIELDS, Field
from tallystar.sources.json_pieces import (
    POSITION_COLUMNS,
    reassemble_records,
    read_text_fragments,
    get_uncompressed_sizes,
)
from tallystar.workspace import stage

Layout = Literal["array", "lines"]

# Higher compression levels are much slower and save little on records that repeat the same field names.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def read_sales(
    spark: SparkSession,
    path: str,
    layout: Layout = "array",
    require_record_no: bool = False,
) -> DataFrame:
    """Read the JSON sales export into the sales extract schema.

    Existing ``record_no`` values are preserved. If no record has one and it is not required, records
    are numbered by file and then by position within the file. A file that has records but none of
    the expected fields is not a sales export and is rejected.
    """
    records_df = _READERS[layout](spark, path, (RECORD_NO, *SALES_FIELDS))
    row_count, numbered_count = records_df.selectExpr(
        "count(*)", "count(record_no)"
    ).first()
    if numbered_count < row_count:
        if numbered_count or require_record_no:
            raise DataQualityError(
                f"{row_count - numbered_count} records in {path} have no record_no"
            )
        records_df = _number_in_file_order(records_df)
    return records_df.drop(*POSITION_COLUMNS)


def read_forecast(
    spark: SparkSession, path: str, layout: Layout = "array"
) -> DataFrame:
    """Read the JSON forecast export into the forecast extract schema."""
    return _READERS[layout](spark, path, FORECAST_FIELDS).drop(*POSITION_COLUMNS)


def write_json_lines(df: DataFrame, fields: Sequence[Field], path: str) -> None:
    """Write an extract to a new directory as JSON Lines, using the export's field names."""
    _to_json_objects(df, fields).write.text(path)


def write_json_arrays(
    df: DataFrame, fields: Sequence[Field], path: str, compressed: bool = False
) -> None:
    """Write an extract to a new directory as one JSON array per partition, using the export's field names.

    Each task streams its output without buffering or sorting it. ``compressed`` writes gzip files.
    """

    def wrap_in_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array_started = False
        for batch in filter(len, batches):
            if not array_started:
                yield pa.record_batch([["[" + batch[0][0].as_py()[1:]]], ["text"])
            yield batch if array_started else batch.slice(1)
            array_started = True
        if array_started:
            yield pa.record_batch([["]"]], ["text"])

    arrays_df = (
        _to_json_objects(df, fields)
        .selectExpr("',' || value AS text")
        .mapInArrow(wrap_in_array, "text string")
    )
    # The first task writes a file even with no rows, and an empty file is not a valid JSON array.
    writer = create_labels_df(df.sparkSession, "text", ["[]"]).union(arrays_df).write
    writer.options(**(_GZIP_OPTIONS if compressed else {})).text(path)


def _to_json_objects(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    record = struct(*(col(field.column).alias(field.json_name) for field in fields))
    return df.select(to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def _read_lines(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    raw_df = read_text_fragments(spark, path, "\n").filter(r"value RLIKE r'[^ \t\r]'")
    parsed_df = json_arrays.with_json_value(
        raw_df.withColumn("_row", monotonically_increasing_id()),
        "record",
        "value",
        f"struct<{json_arrays.record_schema(fields)}>",
    )
    lines_df = parsed_df.selectExpr(
        *POSITION_COLUMNS,
        f"record IS NOT NULL AND {json_arrays.valid_decimals_condition(fields)} AS _sound",
        f"{_has_known_field(fields, 'value')} AS _known",
        *json_arrays.record_columns(fields),
    )
    lines_df = stage(lines_df, "records")
    validation_df = lines_df.groupBy("_path").agg(
        expr("min(_sound) AS sound"), expr("NOT max(_known) AS alien")
    )
    if malformed_path := _find_first_malformed_file(validation_df, path, 1):
        raise DataQualityError(
            f"{malformed_path} holds a line that is not exactly one well-typed JSON record"
        )
    return lines_df.drop("_sound", "_known")


def _read_arrays(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read JSON arrays, first assuming one record per fragment, which holds for flat records and avoids a shuffle.

    Braces inside values, nested objects or corrupt data produce fragments that fail array validation.
    Only the fragments of those files are reassembled into records and revalidated.
    """
    raw_df = read_text_fragments(spark, path, "}")
    fragments_df = stage(_parse_fragments(raw_df, fields), "pieces")
    sizes_df = get_uncompressed_sizes(spark, path)
    validation_df = _validate_fragments(fragments_df, sizes_df)
    if _find_first_malformed_file(
        validation_df, path, max(count_input_files(raw_df), 1)
    ):
        failed_files_df = stage(
            validation_df.filter("NOT sound").select("_path"), "files"
        )
        records_df = reassemble_records(
            lookup(raw_df, failed_files_df, ["_path"], "left_semi", stored=True)
        )
        records_df = stage(_parse_fragments(records_df, fields), "records")
        if malformed_path := _find_first_malformed_file(
            _validate_fragments(records_df, sizes_df), path, 1
        ):
            raise DataQualityError(
                f"{malformed_path} is not one JSON array of well-typed records"
            )
        fragments_df = lookup(
            fragments_df, failed_files_df, ["_path"], "left_anti", stored=True
        ).unionByName(records_df)
    return fragments_df.filter("_lead IN ('[', ',')").select(
        *POSITION_COLUMNS, *(field.column for field in fields)
    )


_READERS = {"array": _read_arrays, "lines": _read_lines}


def _find_first_malformed_file(
    validation_df: DataFrame, path: str, expected_count: int
) -> str | None:
    """Return the first malformed file's path, if any. Raise if a file is missing, empty or has no known fields."""
    file_count, malformed_path, unrecognised_path = validation_df.selectExpr(
        "count(*)",
        "min(IF(sound, NULL, _path))",
        "min(IF(sound AND alien, _path, NULL))",
    ).first()
    if file_count < expected_count:
        raise DataQualityError(f"{path} holds an empty file, or none")
    if unrecognised_path:
        raise DataQualityError(
            f"no record of {unrecognised_path} has any of the export's fields"
        )
    return malformed_path


def _has_known_field(fields: Sequence[Field], json_expr: str) -> str:
    """Build a SQL condition that ``record`` has any of ``fields``. ``json_expr`` is reparsed only if all are null."""
    has_value = " OR ".join(
        f"record.{quoted(field.json_name)} IS NOT NULL" for field in fields
    )
    field_names = ", ".join(literal(field.json_name) for field in fields)
    return f"IF({has_value}, true, arrays_overlap(json_object_keys({json_expr}), array({field_names})) IS TRUE)"


def _parse_fragments(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each fragment as a record. ``_lead`` is its leading delimiter, or null if the fragment is malformed."""
    json_expr = "concat(substring(value, instr(value, '{')), '}')"
    parsed_df = raw_df.withColumn(
        "record",
        json_arrays.parse_object(expr(json_expr), json_arrays.record_schema(fields)),
    )
    delimiter_expr = r"translate(substring_index(value, '{', 1), ' \t\r\n', '')"
    is_valid = (
        f"record._malformed IS NULL AND {json_arrays.valid_decimals_condition(fields)}"
    )
    return parsed_df.selectExpr(
        *POSITION_COLUMNS,
        "_file_bytes",
        "octet_length(value) AS _bytes",
        f"""CASE WHEN IF(contains(value, '{{'),
                         {delimiter_expr} IN ('[', ',') AND {is_valid},
                         {delimiter_expr} IN (']', '[]'))
            THEN {delimiter_expr} END AS _lead""",
        f"{_has_known_field(fields, json_expr)} AS _known",
        *json_arrays.record_columns(fields),
    )


def _validate_fragments(fragments_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Check that each file's fragments are all valid, form exactly one array and account for every byte.

    ``sizes_df`` is the output of :func:`get_uncompressed_sizes`, which covers only compressed files.
    """
    opens_array = "_lead IN ('[', '[]')"
    closes_array = "_lead IN (']', '[]')"
    splits_df = fragments_df.groupBy("_path", "_file_bytes", "_split").agg(
        expr("sum(_bytes + 1) AS bytes"),
        expr("count_if(_lead IS NULL) AS faulty"),
        expr(f"count_if({opens_array}) + count_if({closes_array}) AS brackets"),
        expr(f"min(_row) <=> min(IF({opens_array}, _row, NULL)) AS opens_first"),
        expr(f"max(_row) <=> max(IF({closes_array}, _row, NULL)) AS closes_last"),
        expr(f"max(IF({closes_array}, NULL, _known)) AS known"),
    )
    joined_df = splits_df.join(sizes_df, "_path", "left").withColumn(
        "_file_bytes", coalesce("_text_bytes", "_file_bytes")
    )
    return joined_df.groupBy("_path", "_file_bytes").agg(
        expr(
            """sum(faulty) = 0 AND sum(brackets) = 2 AND sum(bytes) = _file_bytes + 1
               AND min_by(opens_first, _split) AND max_by(closes_last, _split) AS sound"""
        ),
        expr("max(known) IS FALSE AS alien"),
    )


def _number_in_file_order(records_df: DataFrame) -> DataFrame:
    splits_df = records_df.groupBy("_path", "_split").agg(
        count("*").alias("count"), F.max("_row").alias("last_row")
    )
    running_counts_df = with_running_totals(
        splits_df, ["_path", "_split"], {"last_no": "count"}
    )
    offsets_df = running_counts_df.selectExpr(
        "_path", "_split", "last_no - last_row AS _shift"
    )
    joined_df = lookup(records_df, offsets_df, ["_path", "_split"])
    return joined_df.withColumn("record_no", expr("_row + _shift")).select(
        *records_df.columns
    )

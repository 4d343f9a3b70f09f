"""CSV I/O for reporting tools: UTF-8, a header row, ISO dates, and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    # An explicit line separator stops the parser from normalising line breaks inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so cap the rows per file.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_csv` output, failing on malformed rows. Null strings are read as empty strings.

    Only strings can contain line breaks, so tables without string columns are read as splittable files.
    """
    has_string_columns = "string" in schema.replace(",", " ").split()
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_string_columns, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path, enforceSchema=False).fillna("")

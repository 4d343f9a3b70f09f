"""Runtime helpers for the corpus operators: shipping code to workers and materializing intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallystar.session import session_settings
from tallystar.workspace import new_scratch_dir, scratch_scope

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to Python workers, unless it was loaded from an archive and is already on their path."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-code.zip"
    )
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and not archive.exists():
            archive.parent.mkdir(exist_ok=True)
            with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
                for source in _PACKAGE_DIR.rglob("*.py"):
                    zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
            spark.sparkContext.addPyFile(str(archive))


def materialize_to_parquet(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with Parquet ``options``, eagerly freeing shuffle files."""
    return _write_and_reload(df, new_scratch_dir(df.sparkSession, label), **options)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate tables it created."""
    folder = new_scratch_dir(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(build(), folder)


def _write_and_reload(df: DataFrame, folder: str, **options: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def row_key() -> Column:
    """Build a join key that handles null or duplicate ``doc_id`` values. Rows with the same id and text share a key."""
    return F.struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("content")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def rewrite_texts(
    docs: DataFrame,
    findings: DataFrame,
    column: str,
    rewrite: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` on :func:`row_key` and set ``text`` to ``rewrite(findings[column])`` in matched rows."""
    key_col = temp_column_name()
    findings_col = temp_column_name()
    joined = docs.join(
        findings.select("key", column).toDF(key_col, findings_col),
        row_key() == col(key_col),
        "left",
    )
    text = when(col(findings_col).isNull(), col("text")).otherwise(
        rewrite(col(findings_col))
    )
    return joined.withColumn("text", text).drop(key_col, findings_col)

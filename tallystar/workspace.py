"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.filesystem import resolve

# Paths to clean up for the active scratch scope: its directory, followed by the checkpoints created in the scope.
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out. It then works in Spark's own folder for the
    application, which Spark removes when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or f"{SparkFiles.getRootDirectory()}/shared")
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_persistent_dir(spark: SparkSession, name: str) -> str:
    """A path that is the same for every session with the same ``spark.checkpoint.dir``."""
    return f"{get_shared_dir(spark)}/tallystar/{name}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or under the application's directory if there is none."""
    scope_paths = _scope.get()
    parent_dir = (
        scope_paths[0]
        if scope_paths
        else get_persistent_dir(spark, spark.sparkContext.applicationId)
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory, and on exit delete everything staged or checkpointed inside the block.

    Intended for jobs that write out their results. A DataFrame staged inside the block cannot be used outside it.
    """
    scope_paths = [new_scratch_dir(spark, "scratch")]
    token = _scope.set(scope_paths)
    try:
        yield scope_paths[0]
    finally:
        _scope.reset(token)
        for folder in scope_paths:
            filesystem, path = resolve(spark, folder)
            filesystem.delete(path, True)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream steps column pruning and accurate size statistics."""
    staging_dir = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which has less startup overhead than :func:`stage`."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if scope_paths := _scope.get():
        scope_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed

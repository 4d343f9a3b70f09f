"""Broadcast and partitioning decisions based on size estimates, without scanning the data."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``, including empty ones, without fetching their names."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for expensive processing, unless the scan is large enough to use them all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        estimate_size_bytes(df) >= cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df if uses_all_cores else df.repartition(cores, key)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Apply :func:`spread` only if there are fewer input splits than cores. Use when shuffling is expensive too."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        spread(df, key)
        if estimate_size_bytes(df) < cores * _get_sql_conf(df).filesOpenCostInBytes()
        else df
    )


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()

"""File utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as an OS path, or None if it is not on the local filesystem."""
    filesystem, hadoop_path = resolve(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    # Concatenate in the JVM: a long-running stream has thousands of releases, and each Py4J call is slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    filesystem, path = resolve(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder``, excluding uncommitted writes. Return 0 if it does not exist."""

    def get_file_count(path: str) -> int:
        filesystem, hadoop_path = resolve(spark, path)
        return (
            filesystem.getContentSummary(hadoop_path).getFileCount()
            if filesystem.exists(hadoop_path)
            else 0
        )

    return get_file_count(folder) - get_file_count(f"{folder}/_temporary")

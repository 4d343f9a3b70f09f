"""Landing zone I/O: one UTF-8 file per delivery, stored as ``<file_id>.json`` or under ``file_id=<file_id>/``.

Deliveries are written in bundles of about a thousand files, identified by the ``lot`` partition column. Each bundle is
written by one task and committed by renaming its ``lot=<id>`` directory. Only a few dozen bundles are listed at a time.

On a mounted filesystem, bundles are sealed: their files are stored in ``lot=sealed-<id>/`` and count as committed once
listed in ``lot=<id>.manifest``. Spark then lists and tracks only the manifest, and tasks open the files it references.
"""

from __future__ import annotations

import glob
import math
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    pmod,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallystar.operators.sizing import count_input_files
from tallystar.session import session_settings
from tallystar.sources import filesystem
from tallystar.workspace import new_scratch_dir, scratch_scope

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_ID_PATTERN = r"[/=](-?[0-9]+)(\.json|/part-[^/]*)\z"
_FILES_PER_TASK = 1000
_LOTS_AT_ONCE = 64
_BUNDLES_PER_TASK = 8
_BYTES_AT_ONCE = 4 << 20
_SEALED_PREFIX = "lot=sealed-"
_SEALED_BUNDLE_PATTERN = rf"/{_SEALED_PREFIX}[0-9a-f]{{32}}/"
_MANIFEST_PATTERN = r"/lot=([0-9a-f]{32})\.manifest\z"


def land_files(deliveries: DataFrame, folder: str) -> None:
    """Write each delivery's ``json_text`` to its own file, skipping deliveries that have already landed.

    Every file ends with a newline, because Spark skips empty files and would otherwise miss empty deliveries.
    The file count is verified after the write: if ``folder`` is not shared storage, the files stay on the executors.
    """
    spark = deliveries.sparkSession
    with scratch_scope(spark):
        pending = deliveries.select("file_id", "json_text")
        if _entries(spark, folder):
            existing_ids = process_landed_files(
                spark, folder, lambda files: files.select("file_id")
            )
            pending = pending.join(existing_ids, "file_id", "left_anti")
        pending_count = pending.count()
        parallelism = spark.sparkContext.defaultParallelism
        num_bundles = max(math.ceil(pending_count / _FILES_PER_TASK), parallelism)
        bundle_index = pmod(F.hash("file_id"), lit(num_bundles))
        if mount_path := filesystem.get_local_path(spark, folder):
            # Give each task several bundles to amortize startup and commit overhead, rounding up to full task waves.
            num_tasks = parallelism * math.ceil(
                num_bundles / (parallelism * _BUNDLES_PER_TASK)
            )
            landed_count = _write_to_mount(
                pending.repartitionById(num_tasks, bundle_index % num_tasks).withColumn(
                    "lot", bundle_index
                ),
                mount_path,
            )
        else:
            initial_count = filesystem.count_files(spark, folder)
            partitioned = pending.repartitionById(num_bundles, bundle_index)
            bundled = partitioned.withColumn(
                "lot", concat(lit(f"{uuid.uuid4().hex}-"), bundle_index)
            )
            writer = bundled.write.mode("append").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer.partitionBy("lot", "file_id").text(folder)
            landed_count = filesystem.count_files(spark, folder) - initial_count
    if landed_count < pending_count:
        raise OSError(
            f"only {landed_count} of {pending_count} deliveries arrived in {folder}; can all executors reach it?"
        )


def process_landed_files(
    spark: SparkSession, folder: str, process: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``process`` to :func:`read_landed_files`, one group of bundles at a time, and stage the combined result."""
    names = _entries(spark, folder)
    bundle_paths = [f"{folder}/{name}" for name in names if name.startswith("lot=")]
    unbundled_paths = (
        [f"{folder}/{name}" for name in names if not name.startswith("lot=")]
        if bundle_paths
        else [folder]
    )
    path_groups = [
        bundle_paths[offset : offset + _LOTS_AT_ONCE]
        for offset in range(0, len(bundle_paths), _LOTS_AT_ONCE)
    ]
    staging_dir = new_scratch_dir(spark, "landed")
    for paths in filter(None, [*path_groups, unbundled_paths]):
        with session_settings(spark, get_listing_conf(spark)):
            files = read_landed_files(spark.read, paths)
        result = process(coalesce_small_files(files, count_input_files(files)))
        result.write.parquet(staging_dir, mode="append")
    return spark.read.schema(result.schema).parquet(staging_dir)


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Read the ``file_id`` and ``json_text`` of each file in ``folder`` as a batch or streaming DataFrame.

    Files that do not follow the naming convention use a hash of their path as the ID.
    """
    raw_files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    # Unlike a filter on ``path``, a metadata filter is applied before the file is opened.
    file_path = col("_metadata.file_path")
    paths = [folder] if isinstance(folder, str) else folder
    selects_subset = re.search(
        rf"[*?\[{{]|{_SEALED_PREFIX}",
        "".join(paths).removesuffix(_build_exclusion_glob(_SEALED_PREFIX)),
    )
    # Use manifests only if tasks can open the files directly and ``folder`` does not select a subset of them.
    if (
        filesystem.get_local_path(raw_files.sparkSession, paths[0])
        and not selects_subset
    ):
        files = _expand_manifests(
            raw_files.filter(~file_path.rlike(_SEALED_BUNDLE_PATTERN))
        )
    else:
        files = raw_files.filter(~file_path.rlike(_MANIFEST_PATTERN))
    return files.selectExpr(
        f"coalesce(try_cast(regexp_extract(path, r'{_FILE_ID_PATTERN}') AS bigint), xxhash64(path)) AS file_id",
        "string(content) AS json_text",
    )


def count_sealed_bundles(spark: SparkSession, folder: str) -> int:
    """Return the number of sealed bundles in ``folder``."""
    mount_path = filesystem.get_local_path(spark, folder)
    return len(glob.glob("lot=*.manifest", root_dir=mount_path)) if mount_path else 0


def get_watch_glob(spark: SparkSession, folder: str) -> str:
    """Return the glob a stream should pass to :func:`read_landed_files`, excluding sealed bundle directories.

    Hadoop cannot glob names that contain a colon, so in that case the whole of ``folder`` is listed.
    """
    mount_path = filesystem.get_local_path(spark, folder)
    if not count_sealed_bundles(spark, folder) or any(
        ":" in name for name in (mount_path, *os.listdir(mount_path))
    ):
        return folder
    return f"{folder}/{_build_exclusion_glob(_SEALED_PREFIX)}"


def get_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for listing many small files. By default, Spark launches one listing task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def coalesce_small_files(files: DataFrame, file_count: int) -> DataFrame:
    """Coalesce a scan of about ``file_count`` landed files into fewer, larger partitions.

    Spark assigns at most 32 files to a task, however small they are, and each task writes its own output file.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(parallelism, file_count // _FILES_PER_TASK))


def _build_exclusion_glob(prefix: str) -> str:
    """Build a glob for non-hidden names that do not start with ``prefix``, by enumerating each mismatch position."""
    alternatives = [
        f"{prefix[:i]},{prefix[:i]}[!{prefix[i]}]*" for i in range(1, len(prefix))
    ]
    return f"{{[!{prefix[0]}_.]*,_*=*,{','.join(alternatives)}}}"


def _entries(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names in ``folder``, with each sealed bundle represented by its manifest."""
    return [
        name
        for name in filesystem.list_names(spark, folder)
        if not name.startswith(("_", ".", _SEALED_PREFIX))
    ]


def _expand_manifests(raw_files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of each file, replacing manifests with the files they list.

    Manifests and data files share one scan: a union would add a second streaming source, breaking existing checkpoints.
    """

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, buffered_bytes = [], 0
            for processed_count, path in enumerate(paths.to_pylist(), 1):
                contents.append(Path(path).read_bytes() if path else None)
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_AT_ONCE or processed_count == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    is_manifest = col("path").rlike(_MANIFEST_PATTERN)
    content = col("content")
    files = raw_files.select(
        "path",
        regexp_replace("path", _MANIFEST_PATTERN, f"/{_SEALED_PREFIX}$1/").alias("lot"),
        when(~is_manifest, content).alias("content"),
        when(is_manifest, split(content.cast("string"), "\n")).alias("names"),
    ).withColumn("name", explode_outer("names"))
    bundled_file_path = concat("lot", "name")
    return files.select(
        coalesce(bundled_file_path, "path").alias("path"),
        coalesce(
            content,
            read_contents(regexp_replace(bundled_file_path, r"\Afile:(//[^/]*)?", "")),
        ).alias("content"),
    )


def _write_to_mount(deliveries: DataFrame, folder: str) -> int:
    """Write each bundle directly to a ``folder`` mounted on every node, and return the number of files committed.

    This bypasses Hadoop, which on a mount spawns a process per file, checksum and directory just to set permissions.
    Each task attempt writes to hidden staging directories and emits a commit marker per bundle. Spark commits the
    markers of one attempt per task, and only bundles with a marker are published and sealed, so task retries cannot
    create duplicates.
    """
    spark = deliveries.sparkSession
    staging_dir = f"{folder}/_temporary/{uuid.uuid4().hex}"
    markers_dir = new_scratch_dir(spark, "receipts")

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle_ids: dict[int, str] = {}
        for batch in batches:
            for bundle_index, file_id, content in zip(
                batch["lot"].to_pylist(), batch["file_id"].to_pylist(), batch["text"]
            ):
                if bundle_index not in bundle_ids:
                    bundle_ids[bundle_index] = uuid.uuid4().hex
                    os.makedirs(f"{staging_dir}/lot={bundle_ids[bundle_index]}")
                with open(
                    f"{staging_dir}/lot={bundle_ids[bundle_index]}/{file_id}.json", "ab"
                ) as file:
                    file.write(content.as_buffer())
        for bundle_id in bundle_ids.values():
            names = sorted(os.listdir(f"{staging_dir}/lot={bundle_id}"))
            with open(f"{staging_dir}/lot={bundle_id}.manifest", "wb") as manifest:
                manifest.write("\n".join(names).encode())
            yield pa.record_batch([[bundle_id], [str(len(names))]], ["lot", "files"])

    contents = deliveries.selectExpr(
        "lot", "file_id", r"binary(coalesce(json_text, '') || '\n') AS text"
    )
    os.makedirs(folder, exist_ok=True)
    landed_count = 0
    try:
        contents.mapInArrow(
            write_bundles, "lot string, files string"
        ).write.partitionBy("lot").text(markers_dir)
        for name in filesystem.list_names(spark, markers_dir):
            if os.path.isdir(f"{staging_dir}/{name}"):
                landed_count += len(os.listdir(f"{staging_dir}/{name}"))
                os.rename(
                    f"{staging_dir}/{name}",
                    f"{folder}/{_SEALED_PREFIX}{name.removeprefix('lot=')}",
                )
                os.rename(f"{staging_dir}/{name}.manifest", f"{folder}/{name}.manifest")
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    return landed_count

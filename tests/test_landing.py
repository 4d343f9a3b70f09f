"""Tests for writing deliveries to a mounted landing directory and ingesting them."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.sources import landing
from tallystar.sources.landing import land_files, read_landed_files
from tallystar.streaming.files import (
    ingest_files,
    read_ingested_records,
    quarantined_files,
    start_file_ingest,
)
from tests.helpers import rows
from tests.samples import make_df


def land_test_files(spark, landing_dir, file_ids):
    land_files(
        make_df(
            spark,
            [(file_id, "[{}]") for file_id in file_ids],
            "file_id bigint, json_text string",
        ),
        str(landing_dir),
    )


def read_ingested_ids(spark, stream_dir):
    return [
        file_id
        for (file_id,) in rows(
            read_ingested_records(spark, str(stream_dir)).select("file_id")
        )
    ]


def test_writes_one_file_and_no_directory_per_delivery(spark, tmp_path):
    deliveries = [
        (-1, '["é"]\r\n'),
        (0, None),
        *((file_id, f"[{file_id}]") for file_id in range(1, 200)),
    ]
    land_files(
        make_df(spark, deliveries, "file_id bigint, json_text string"),
        tmp_path.as_uri(),
    )
    landed_files = {path.name: path.read_bytes() for path in tmp_path.glob("*/*")}
    assert landed_files == {
        f"{file_id}.json": f"{text or ''}\n".encode() for file_id, text in deliveries
    }


def test_rejects_duplicate_file_ids(spark, tmp_path):
    with pytest.raises(OSError, match="1 of 2"):
        land_files(
            make_df(
                spark, [(1, "[]"), (1, "[{}]")], "file_id bigint, json_text string"
            ),
            str(tmp_path),
        )


def test_stream_ingests_each_delivery_once_and_skips_orphaned_staging_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    stream_dir = str(tmp_path / "stream")
    staging_dir = landing_dir / "_temporary" / "stopped" / "lot=0"
    staging_dir.mkdir(parents=True)
    (staging_dir / "1.json").write_text("[{}]")
    for count in (20, 40):
        deliveries = [(file_id, "[{}]") for file_id in range(count)]
        land_files(
            make_df(spark, deliveries, "file_id bigint, json_text string"),
            str(landing_dir),
        )
        ingest_files(spark, str(landing_dir), stream_dir)
    assert rows(read_ingested_records(spark, stream_dir).select("file_id")) == [
        (file_id,) for file_id in range(40)
    ]
    assert len(list(landing_dir.glob("lot=*/**/*"))) == 40


def test_checkpoint_tracks_lots_instead_of_individual_files(spark, tmp_path):
    landing_dir = tmp_path / "landing zone é%20"
    stream_dir = tmp_path / "stream"
    land_test_files(spark, landing_dir, range(500))
    ingest_files(spark, str(landing_dir), str(stream_dir))
    assert read_ingested_ids(spark, stream_dir) == list(range(500))
    (source_log_dir,) = (stream_dir / "checkpoints/files/sources").iterdir()
    assert (
        (source_log_dir / "0").read_text().count('"path"')
        == len({path.parent for path in landing_dir.glob("*/*.json")})
        < 500
    )


@pytest.mark.parametrize("name, child", [("at 10:00", "late"), ("landing", "at 10:00")])
def test_supports_colons_in_directory_names(spark, tmp_path, name, child):
    landing_dir = tmp_path / name
    stream_dir = tmp_path / "stream"
    land_test_files(spark, landing_dir, range(5))
    (landing_dir / child).mkdir()
    (landing_dir / child / "5.json").write_text("[{}]")
    ingest_files(spark, str(landing_dir), str(stream_dir))
    assert read_ingested_ids(spark, stream_dir) == list(range(6))


def test_standalone_files_and_committed_lots_are_ingested_once_after_batch_replay(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    stream_dir = tmp_path / "stream"
    landing_dir.mkdir()
    (landing_dir / "0.json").write_text("[{}]")
    ingest_files(spark, str(landing_dir), str(stream_dir))
    # The truncated JSON payload is synthetic.
    land_files(
        make_df(
            spark,
            [(1, "[{}]"), (-1, "[{"), (-2, None)],
            "file_id bigint, json_text string",
        ),
        str(landing_dir),
    )
    for file_id, subdir in enumerate(
        ["", "l", "late/deep", "lot=7", "lot=sealed", "_day=1", "_hidden", ".hidden"], 2
    ):
        (landing_dir / subdir).mkdir(parents=True, exist_ok=True)
        (landing_dir / subdir / f"{file_id}.json").write_text("[{}]")
    ingest_files(spark, str(landing_dir), str(stream_dir))
    for commit_file in (stream_dir / "checkpoints/files/commits").glob("*1*"):
        commit_file.unlink()
    ingest_files(spark, str(landing_dir), str(stream_dir))
    assert read_ingested_ids(spark, stream_dir) == list(range(8))
    assert rows(quarantined_files(spark, str(stream_dir))) == [(-2, "\n"), (-1, "[{\n")]


def test_running_stream_ingests_new_lots_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    stream_dir = str(tmp_path / "stream")
    landing_dir.mkdir()
    for count in (10, 20):
        (query,) = start_file_ingest(spark, str(landing_dir), stream_dir, "1 second")
        try:
            land_test_files(spark, landing_dir, range(count))
            # The first call may return based on a directory listing that started before the files landed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert read_ingested_ids(spark, stream_dir) == list(range(count))


def test_uncommitted_lot_is_ingested_exactly_once_after_retry(
    spark, tmp_path, monkeypatch
):
    def fail_manifest_rename(source, target, rename=os.rename):
        if str(target).endswith(".manifest"):
            raise OSError("stopped")
        rename(source, target)

    landing_dir = tmp_path / "landing"
    stream_dir = str(tmp_path / "stream")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(os, "rename", fail_manifest_rename)
        land_test_files(spark, landing_dir, range(20))
    ingest_files(spark, str(landing_dir), stream_dir)
    land_test_files(spark, landing_dir, range(20))
    ingest_files(spark, str(landing_dir), stream_dir)
    assert read_ingested_ids(spark, stream_dir) == list(range(20))


def test_stream_fails_until_missing_lot_file_is_restored(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    stream_dir = str(tmp_path / "stream")
    land_test_files(spark, landing_dir, range(20))
    (missing_file,) = landing_dir.glob("*/7.json")
    missing_file.unlink()
    with pytest.raises(StreamingQueryException, match="7.json"):
        ingest_files(spark, str(landing_dir), stream_dir)
    missing_file.write_text("[{}]")
    ingest_files(spark, str(landing_dir), stream_dir)
    assert read_ingested_ids(spark, stream_dir) == list(range(20))


@pytest.mark.parametrize("way", ["folder", "viewfs", "pattern", "lots"])
def test_committed_lots_are_fully_read_for_each_path_style(
    spark, tmp_path, monkeypatch, way
):
    monkeypatch.setattr(landing, "_BYTES_AT_ONCE", 100)
    monkeypatch.setattr(landing, "_FILES_PER_TASK", 3)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{way}.link./data", tmp_path.as_uri()
    )
    deliveries = [(file_id, "é" * file_id) for file_id in range(100)]
    land_files(
        make_df(spark, deliveries, "file_id bigint, json_text string"),
        f"{tmp_path}/landing",
    )
    input_path = {
        "folder": f"{tmp_path}/landing",
        "viewfs": f"viewfs://{way}/data/landing",
        "pattern": f"{tmp_path}/landing/*/*.json",
        "lots": [
            str(path) for path in (tmp_path / "landing").glob("lot=*") if path.is_dir()
        ],
    }[way]
    assert rows(read_landed_files(spark.read, input_path)) == [
        (file_id, f"{text}\n") for file_id, text in deliveries
    ]

"""Tests for JSON and CSV sources, file landing, release publishing and the workspace."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tallystar.errors import DataQualityError
from tallystar.sources import json_pieces, landing, releases
from tallystar.sources.csv_files import read_csv, write_csv
from tallystar.sources.extracts import RECORD_NO, SALES_FIELDS
from tallystar.sources.json_arrays import read_entries, select_unreadable_files
from tallystar.sources.json_exports import (
    read_sales,
    write_json_arrays,
    write_json_lines,
)
from tallystar.sources.landing import land_files, read_landed_files
from tallystar.sources.releases import Releases, publish_tables, read_published
from tallystar.workspace import checkpoint, scratch_scope, get_shared_dir, stage
from tests.helpers import rows
from tests.samples import (
    SHOP_SALES,
    as_json,
    make_edge_case_inputs,
    make_df,
    line,
    with_record_numbers,
)

# Synthetic examples of malformed file contents.
MALFORMED = [
    "",
    "null",
    '{"Quantity": 1}',
    '[{"Quantity": 1}',
    '[{"Quantity": 1},]',
    '[{"Quantity": 1}]}',
    '[{"Quantity": 1}] x',
    '[{"Quantity": 1}][{"Quantity": 2}]',
    '[{"Quantity": 1}],[{"Quantity": 2}]',
    '[{"Quantity": 1} {"Quantity": 2}]',
    '[{"Quantity": 1}, null]',
    '[[{"Quantity": 1}]]',
    "[{'Quantity': 1}]",
    '[{"Quantity": 1.5}]',
    '[{"Quantity": "1"}]',
    '[{"Net Price": "1.5"}]',
    '[{"Net Price": true}]',
    '[{"Net Price": NaN}]',
    '[{"Net Price": 1e30}]',
    '{"error": "timed out"}',
    '[{"Quantity": 1}]],"x":[1',
    '[{"Quantity": 1}]],"content":[[{"Quantity": 2}]',
    '[{"Quantity": 1}]]}}',
    '[{"Quantity": 1, "P": {"x": 1}]',
    '[{"Quantity": 1, "City": "}]',
    '[{"Quantity": 1, "City": "\\}"}]',
]


def test_only_a_single_well_typed_array_is_readable(spark):
    valid_texts = [
        "[]",
        " [ {} ]\n",
        '[{"Net Price": 1e2, "Quantity": null, "quantity": "x"}]',
        '[{"Net Price": null}]',
    ]
    files_df = make_df(
        spark,
        list(enumerate([*MALFORMED, None, *valid_texts])),
        "file_id bigint, json_text string",
    )
    assert rows(select_unreadable_files(read_entries(files_df, SALES_FIELDS))) == list(
        enumerate([*MALFORMED, None])
    )


def generate_corrupted_json(count):
    """Yield copies of a valid JSON array with a few random characters deleted, replaced or inserted."""
    rng = random.Random(3)
    for _ in range(count):
        text = '[{"Quantity": 1, "Net Price": 2.5}, {"City": "a"} , {}]'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'[]{},:" \n1\\-'])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def reference_record_count(text):
    """Return the record count from Python's JSON parser, or None if the text is not a well-typed array."""
    try:
        records = json.loads(text)
    except ValueError:
        return None
    is_valid = type(records) is list and all(
        type(record) is dict
        and type(record.get("Quantity", 0)) is int
        and type(record.get("Net Price", 0)) in (int, float)
        for record in records
    )
    return len(records) if is_valid else None


def test_fuzzed_json_record_counts_match_python_parser(spark):
    texts = list(enumerate(generate_corrupted_json(5000)))
    entries_df = read_entries(
        make_df(spark, texts, "file_id bigint, json_text string"), SALES_FIELDS
    )
    counts_df = entries_df.groupBy("file_id").agg(
        expr("IF(min(readable), count(record_pos), NULL)")
    )
    assert rows(counts_df) == [
        (file_id, reference_record_count(text)) for file_id, text in texts
    ]


@pytest.fixture(scope="module")
def malformed_reads(spark, tmp_path_factory):
    """Map each malformed text to a future that reads it alongside a valid file. Reads run concurrently to save time."""

    def read_export(text, export_dir):
        (export_dir / "a.json").write_text(as_json([line()]))
        (export_dir / "b.json").write_text(text)
        return read_sales(spark, str(export_dir))

    with ThreadPoolExecutor(6) as pool:
        return {
            text: pool.submit(read_export, text, tmp_path_factory.mktemp("export"))
            for text in MALFORMED
        }


@pytest.mark.parametrize("text", MALFORMED)
def test_rejects_export_with_one_malformed_array(malformed_reads, text):
    with pytest.raises(DataQualityError):
        malformed_reads[text].result()


@pytest.mark.parametrize(
    "text",
    [
        '{"Quantity": "n/a"}',
        '{"Quantity": 1}{"Quantity": 2}',
        "{},{}",
        "{} x",
        '{"Net Price": "1,50"}',
        "[]",
    ],
)
def test_rejects_export_with_one_malformed_line(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(f'{{"Quantity": 1}}\n{text}\n')
    with pytest.raises(DataQualityError):
        read_sales(spark, str(tmp_path), "lines")


@pytest.mark.parametrize(
    "layout, text",
    [("array", '[{"error": "timed out"}]'), ("lines", '{"error": "timed out"}')],
)
def test_rejects_file_with_no_known_fields(spark, tmp_path, layout, text):
    (tmp_path / "a.json").write_text(
        text.replace('"error": "timed out"', '"Quantity": null')
    )
    assert read_sales(spark, str(tmp_path), layout).count() == 1
    (tmp_path / "b.json").write_text(text)
    with pytest.raises(DataQualityError, match="b.json"):
        read_sales(spark, str(tmp_path), layout)


def test_parses_braces_quotes_and_nesting_across_partitions(shuffling_spark, tmp_path):
    shuffling_spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    rng = random.Random(5)

    def random_text(length):
        return "".join(rng.choices('{}[]",\\ é', k=length))

    lines = [
        line(
            units=n,
            product_name=random_text(9000 if n == 30 else 12),
            city=random_text(3),
        )
        for n in range(1, 90)
    ]
    nested = [
        row
        | {
            "P": [{"Quantity": 7}, {random_text(4): {"y": random_text(5)}}][
                : rng.randrange(3)
            ]
        }
        for row in lines
    ]
    (tmp_path / "a.json").write_text(
        as_json(nested, indent=1, ensure_ascii=False), "utf-8"
    )
    assert rows(read_sales(shuffling_spark, str(tmp_path))) == rows(
        make_df(shuffling_spark, with_record_numbers(lines))
    )
    records_df = json_pieces.reassemble_records(
        json_pieces.read_text_fragments(shuffling_spark, str(tmp_path), "}")
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_rejects_unterminated_record_before_reassembly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_pieces, "MAX_RECORD_BYTES", 2000)
    (tmp_path / "a.json").write_text('[{"P": ' + as_json([line()] * 20))
    with pytest.raises(DataQualityError, match="does not end"):
        read_sales(spark, str(tmp_path))


def test_numbers_array_records_in_file_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    flat = [line(units=units, city="Saarbrücken {[,") for units in range(1, 41)]
    nested = [line(product_name='a}, {"Quantity": 5}'), line(units=7)]
    (tmp_path / "1 first.json").write_text(
        as_json(flat, indent=2, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "2 second.json").write_text(
        as_json([row | {"Promotion": {"Percent": 5}} for row in nested])
    )
    (tmp_path / "3.json").write_text("[ ]\n")
    (tmp_path / "4.json").write_text(as_json(flat[:3]))
    assert rows(read_sales(session, str(tmp_path))) == rows(
        make_df(spark, with_record_numbers(flat + nested + flat[:3]))
    )


@pytest.mark.parametrize(
    "layout, write", [("lines", write_json_lines), ("array", write_json_arrays)]
)
def test_json_round_trip_preserves_extract(spark, tmp_path, layout, write):
    sales_df = make_df(spark, make_edge_case_inputs()["sales_extract"])
    write(sales_df, (RECORD_NO, *SALES_FIELDS), str(tmp_path / "sales"))
    assert rows(read_sales(spark, str(tmp_path / "sales"), layout)) == rows(sales_df)


def test_record_numbering_skips_blank_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"Quantity": 5}\r\n\n \n{"Quantity": 6}')
    assert rows(
        read_sales(spark, str(tmp_path), "lines").select("record_no", "quantity")
    ) == [(1, 5), (2, 6)]


def test_record_numbers_must_be_on_all_records_or_none(spark, tmp_path):
    (tmp_path / "some.json").write_text(as_json([*SHOP_SALES, line()]))
    (tmp_path / "none.json").write_text(as_json([line()]))
    with pytest.raises(DataQualityError, match="record_no"):
        read_sales(spark, str(tmp_path / "some.json"))
    with pytest.raises(DataQualityError, match="record_no"):
        read_sales(spark, str(tmp_path / "none.json"), require_record_no=True)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", ",", '"', "\\", "\n", "\r", " ", "#", "é", "0", " ", "\x00"]
    texts = sorted(
        {"".join(parts) for parts in product(chars, repeat=3)}
        | {"null", "a\r\nb", "a\rb", "x" * 9000}
    )
    schema = "first string, place int, last string"
    df = make_df(
        spark, [(text, index, text) for index, text in enumerate(texts)], schema
    )
    write_csv(df, str(tmp_path / "table"))
    assert rows(read_csv(spark, str(tmp_path / "table"), schema)) == rows(df)


def test_csv_has_header_iso_dates_and_doubled_quotes(spark, tmp_path):
    write_csv(
        spark.sql("""SELECT DATE '2008-02-29' AS day, 'a "b", c' AS text"""),
        str(tmp_path / "table"),
    )
    (file,) = (tmp_path / "table").glob("*.csv")
    assert file.read_text() == 'day,text\n2008-02-29,"a ""b"", c"\n'


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_landing_files_is_idempotent(spark, tmp_path, scheme):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri()
    )
    landing_dir = {
        "file": f"{tmp_path}/landing zone",
        "viewfs": "viewfs://remote/data/landing",
    }[scheme]
    for batch in ([(-1, '["é"]')], [(-1, '["é"]'), (2, None)]):
        land_files(
            make_df(spark, batch, "file_id bigint, json_text string"), landing_dir
        )
    assert rows(read_landed_files(spark.read, landing_dir)) == [
        (-1, '["é"]\n'),
        (2, "\n"),
    ]


def test_reads_landed_files_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_LOTS_AT_ONCE", 3)
    monkeypatch.setattr(landing, "_FILES_PER_TASK", 4)
    land_files(
        make_df(
            spark,
            [(key, "[]") for key in range(40)],
            "file_id bigint, json_text string",
        ),
        str(tmp_path),
    )
    (tmp_path / "40.json").write_text("[]")
    file_counts = []
    result_df = landing.process_landed_files(
        spark, str(tmp_path), lambda df: file_counts.append(len(df.inputFiles())) or df
    )
    assert rows(result_df.select("file_id")) == [(key,) for key in range(41)]
    assert max(file_counts) < 30


def test_landing_fails_when_files_are_not_visible_to_driver(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(DataFrameWriter, "text", lambda writer, path: None)
    with pytest.raises(OSError, match="0 of 1"):
        land_files(
            make_df(spark, [(1, "[]")], "file_id bigint, json_text string"),
            str(tmp_path),
        )


def test_finds_releases_across_commit_marker_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "_MARKERS_PER_SHELF", 3)
    store = Releases(spark, str(tmp_path))
    release_dirs = []
    for number in range(1, 9):
        with store.publish(increment=number not in (1, 4)) as release_dir:
            release_dirs.append(release_dir)
    assert (store.superseded(), store.current(), store.last_number()) == (
        release_dirs[:3],
        release_dirs[3:],
        8,
    )
    assert len(list((tmp_path / "_committed").glob("[!.]*"))) == 4


def test_failed_release_is_not_visible_to_readers(spark, tmp_path):
    location = str(tmp_path)
    publish_tables(spark, {"a": spark.range(1), "b": spark.range(1)}, location)
    with pytest.raises(Exception, match="broken"):
        publish_tables(
            spark,
            {
                "a": spark.range(5),
                "b": spark.range(1).filter("raise_error('broken') = id"),
            },
            location,
        )
    assert read_published(spark, location, "a").count() == 1
    publish_tables(spark, {"a": spark.range(3)}, location)
    assert read_published(spark, location, "a").count() == 3


def test_rejects_incremental_release_after_concurrent_commit(spark, tmp_path):
    store = Releases(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="meanwhile"), store.publish(increment=True):
        with store.publish(increment=True) as committed_dir:
            pass
    assert store.current() == [committed_dir]


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    checkpoint(spark.range(1))
    before = list_checkpoints()
    with scratch_scope(spark):
        checkpoint(spark.range(1))
        assert list_checkpoints() > before
    assert list_checkpoints() == before


def test_scratch_scope_removes_only_its_own_staged_data(spark):
    def get_staging_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_staging_dir(stage(spark.range(1), "outside"))
    with scratch_scope(spark):
        inner_dir = get_staging_dir(stage(spark.range(1), "inside"))
        assert inner_dir.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

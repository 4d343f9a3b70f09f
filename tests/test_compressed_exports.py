"""Tests that JSON exports are compressed on write and validated on read as strictly as uncompressed files."""

import gzip
from pathlib import Path

import pytest

from tallystar.errors import DataQualityError
from tallystar.loading import full_load
from tallystar.sources.extracts import sales_extract
from tallystar.sources.json_exports import read_sales
from tests.helpers import rows
from tests.samples import as_json, make_df, line, with_record_numbers


def test_extract_round_trips_through_compressed_json(spark, generated_dir, monkeypatch):
    def check_compression_and_read(session, sales_path, *_):
        parts = [file.read_bytes() for file in Path(sales_path).glob("part-*")]
        assert 5 * sum(map(len, parts)) < sum(
            len(gzip.decompress(part)) for part in parts
        )
        return rows(read_sales(session, sales_path))

    monkeypatch.setattr(full_load, "load_json", check_compression_and_read)
    assert full_load._load_through_json(spark, generated_dir, None) == rows(
        sales_extract(spark, generated_dir)
    )


def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path):
    lines = [line(units=1), line(product_name="a}, {b"), line(units=3)]
    (tmp_path / "a.json").write_text(as_json(lines[:1]))
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(as_json(lines[1:]).encode()))
    assert rows(read_sales(spark, str(tmp_path))) == rows(
        make_df(spark, with_record_numbers(lines))
    )


# Synthetic malformed payloads.
@pytest.mark.parametrize(
    "text", ["", '[{"Quantity": 1}', '[{"Quantity": 1}]}', '[{"Quantity": 1}]{']
)
def test_malformed_compressed_array_raises_data_quality_error(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(as_json([line()]))
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(text.encode()))
    with pytest.raises(DataQualityError):
        read_sales(spark, str(tmp_path))

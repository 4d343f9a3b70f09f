"""Tests for the data that file delivery jobs persist in addition to their result rows."""

from tallystar.deliveries.drift import profile_fields
from tallystar.deliveries.gate import validate_deliveries
from tallystar.deliveries.reading import read_forecast_files
from tallystar.deliveries.redelivery import DeliveredSales
from tallystar.sources.releases import Releases, read_published
from tests.helpers import rows
from tests.samples import as_json, make_delivery, make_df, line


def test_unreadable_files_are_listed(spark, awkward_dir, tmp_path):
    read_forecast_files(spark, awkward_dir, str(tmp_path))
    assert rows(
        read_published(spark, str(tmp_path), "unreadable_files").select("file_id")
    ) == [(41,)]


def test_accepts_or_quarantines_entire_file(spark, tmp_path):
    rejected_json = as_json([line(), line(units=0)])
    files = [
        make_delivery(1, as_json([line(city=" Columbus\t")] * 2)),
        make_delivery(2, rejected_json),
        make_delivery(3, None),
    ]
    outputs = validate_deliveries(make_df(spark, files, "extract_files"), str(tmp_path))
    assert rows(
        outputs["accepted_lines"].select(
            "file_id", "record_pos", "city", "sales_amount"
        )
    ) == [
        (1, 1, "Columbus", 10),
        (1, 2, "Columbus", 10),
    ]
    assert rows(
        outputs["quarantined_files"].select("file_id", "verdict", "json_text")
    ) == [
        (2, "not_positive", rejected_json),
        (3, "unreadable", None),
    ]


def test_keeps_latest_readable_version_regardless_of_processing_order(spark, tmp_path):
    old = make_delivery(9, as_json([line(units=1)] * 3), "a.json", day=1)
    new = make_delivery(2, as_json([line(units=2)]), "a.json", day=2)
    malformed = make_delivery(3, "[{", "a.json", day=3)
    for name, deliveries in {
        "forwards": [old, new, malformed],
        "backwards": [malformed, new, old],
    }.items():
        table = DeliveredSales(spark, str(tmp_path / name))
        for batch in [*([delivery] for delivery in deliveries), deliveries]:
            table.apply(make_df(spark, batch, "extract_files"))
        assert rows(table.records().select("file_id", "quantity")) == [(2, 2)]
        assert rows(table.files().select("file_id", "versions")) == [(2, 2)]
        assert Releases(spark, str(tmp_path / name)).last_number() == 2


def test_profile_counts_duplicate_key_once_with_last_type(spark):
    files_df = make_df(
        spark,
        [make_delivery(1, '[{"a": 1, "a": "x", "b": 1e999}, {"a": "y"}]')],
        "extract_files",
    )
    profile_df = profile_fields(files_df).select("field_name", "json_type", "records")
    assert rows(profile_df) == [("a", "string", 2), ("b", "number", 1)]


def test_profile_infers_types_despite_nested_duplicate_keys(spark):
    text = r'[{"P": {"x": 1, "x": 2}, "T": [], "a \"b\"": "{", "n": null, "t": "true", "u": false, "v": "\\"}]'
    profile_df = profile_fields(
        make_df(spark, [make_delivery(1, text)], "extract_files")
    ).select("field_name", "json_type")
    expected = {
        "P": "object",
        "T": "array",
        'a "b"': "string",
        "n": "null",
        "t": "string",
        "u": "boolean",
        "v": "string",
    }
    assert dict(rows(profile_df)) == expected


def test_reports_highest_priority_rejection_reason(spark, tmp_path):
    invalid_lines = [
        line(quantity="many"),
        line("13/1/2009"),
        line("2/30/2009"),
        line(brand=None),
        line(price="0"),
        line(continent="Overseas"),
        line(customer_key=99),
    ]
    files = [
        make_delivery(start, as_json([line(), *invalid_lines[start:]]))
        for start in range(8)
    ]
    verdicts_df = validate_deliveries(
        make_df(spark, files, "extract_files"), str(tmp_path)
    )["verdicts"]
    assert rows(verdicts_df.select("file_id", "records", "verdict")) == [
        (0, None, "unreadable"),
        (1, 7, "day_first"),
        (2, 6, "bad_date"),
        (3, 5, "missing_value"),
        (4, 4, "not_positive"),
        (5, 3, "two_continents"),
        (6, 2, "shared_code"),
        (7, 1, "accepted"),
    ]

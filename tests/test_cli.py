"""End-to-end CLI tests, from loading the sales and forecast JSON exports to querying the star schema."""

import shutil
from pathlib import Path

import pytest

from tallystar.cli import main
from tallystar.jobs import discover_jobs
from tallystar.sources.extracts import FORECAST_FIELDS
from tallystar.sources.releases import Releases, read_published
from tests.helpers import rows
from tests.samples import SHOP_FORECAST, SHOP_SALES, as_json, line, with_record_numbers


@pytest.fixture
def exports(spark, tmp_path):
    """Return a function that writes the sales and forecast exports and returns their CLI arguments."""

    def write_exports(sales):
        records = [
            {name: value for name, value in row.items() if name != "record_no"}
            for row in sales
        ]
        (tmp_path / "sales.json").write_text(as_json(records, indent=2))
        (tmp_path / "forecast.json").write_text(as_json(SHOP_FORECAST, FORECAST_FIELDS))
        return [
            "--sales",
            str(tmp_path / "sales.json"),
            "--forecast",
            str(tmp_path / "forecast.json"),
        ]

    return write_exports


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a CLI command and returns its result rows."""

    def run_command(*args):
        assert main([*args, "--save", str(tmp_path / "answer")]) == 0
        return rows(read_published(spark, str(tmp_path / "answer"), "result"))

    return run_command


def test_load_then_merge(exports, answer, tmp_path):
    star_args = ["--star", str(tmp_path / "star")]
    checks = answer("load", *exports(SHOP_SALES), *star_args, "--deduplicate")
    assert len(checks) == 9 and ("revenue", 480, 480, True) in checks
    (tmp_path / "more.json").write_text(
        as_json(with_record_numbers([line(), line(units=0)], start=100))
    )
    assert ("fact_sales", 7, 8) in [
        row[:3]
        for row in answer("merge", "--sales", str(tmp_path / "more.json"), *star_args)
    ]


def test_rejected_load_returns_nonzero_exit_code(exports, tmp_path, capsys):
    star_args = ["--star", str(tmp_path / "star")]
    assert (
        main(
            ["load", *exports([*SHOP_SALES, line("13/1/2009")]), *star_args, "--strict"]
        )
        == 1
    )
    assert "day_first" in capsys.readouterr().err
    assert main(["audit", *star_args]) == 1


def test_invalid_export_preserves_previous_release(
    spark, exports, shop_star, shop_location, tmp_path
):
    location = str(shutil.copytree(shop_location, tmp_path / "star"))
    args = ["load", *exports([*SHOP_SALES, line("13/1/2009")]), "--star", location]
    assert main([*args, "--month-first-only"]) == 1
    # Simulate a source system failure.
    (tmp_path / "sales.json").write_text('{"error": "timed out"}')
    assert main(args) == 1
    assert Releases(spark, location).last_number() == 1


def test_dashboard_applies_all_filters(shop_star, shop_location, answer, tmp_path):
    filter_args = [
        "--filter",
        "state_province=Ohio",
        "--filter",
        "state_province=Georgia",
        "--filter",
        "brand=Acme",
    ]
    dashboard_rows = answer(
        "dashboard",
        "--star",
        shop_location,
        "--to",
        str(tmp_path / "page"),
        *filter_args,
    )
    assert len([row for row in dashboard_rows if row[0] == "trend"]) == 24
    assert [row for row in dashboard_rows if row[4]] == [
        ("brand", "Acme", None, None, 120, None),
        ("customer", "11", None, None, 120, None),
        ("kpi", "all", None, None, 120, None),
        ("matrix", "11", 1, "Appliances", 120, None),
        ("product", "1", None, None, 120, None),
        ("trend", "2008-02", None, None, 100, None),
        ("trend", "2009-02", None, None, 120, None),
    ]


def test_query_commands_read_published_star_schema(shop_star, shop_location, answer):
    star_args = ["--star", shop_location]
    measure_args = [
        "--measures",
        "sales",
        "variance",
        "--by",
        "brand",
        "--filter",
        "year=2009",
    ]
    assert answer("measure", *star_args, *measure_args) == [
        ("Acme", 240, -30),
        ("Bolt", 120, 70),
    ]
    assert answer(
        "sql",
        *star_args,
        "SELECT sum(quantity) FROM fact_sales",
        "--filter",
        "is_weekend=true",
    ) == [(9,)]
    assert answer("report", *star_args, "date_check") == [
        (9, 0, 0, 0, 0, 9, 12, 31, True)
    ]


def test_jobs_are_listed_and_run_by_name(shop_dir, answer, capsys):
    assert main(["jobs"]) == 0
    assert "duplicate_summary" in capsys.readouterr().out
    assert answer("run", "duplicate_summary", "--data", shop_dir) == [(9, 6, 3, 33.3)]


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []


@pytest.mark.parametrize(
    "choice", ["year=last", "is_weekend=maybe", "colour=Red", "brand"]
)
def test_invalid_filter_exits_with_usage_error(choice):
    with pytest.raises(SystemExit, match="2"):
        main(["measure", "--star", "unused", "--filter", choice])

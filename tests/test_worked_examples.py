"""Check report and profiling jobs against hand-calculated results for the nine-row sample sales dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tallystar.jobs import discover_jobs
from tests.helpers import rows
from tests.samples import (
    SHOP_FORECAST,
    SHOP_SALES,
    line,
    with_record_numbers,
    write_inputs,
)

BUSINESS, US = "Business Account", "United States"
ALMOST_100 = Decimal("99.9999")
OVER_20 = Decimal("20.0001")
VIEWS = [
    {"view_id": 1},
    {"view_id": 2, "year_list": [2009], "country_list": ["Germany"]},
    {"view_id": 3, "year_list": [2009], "state_list": ["Ohio"]},
    {"view_id": 4, "brand_list": ["acme"]},
]

# Maps each job name to a SQL filter on its output, followed by the expected rows.
EXAMPLES = {
    "kpi_summary": (
        "true",
        (1, 660, 13, 9, 6, 300, 360, None, 320, 340, None),
        (2, 240, 7, 5, 3, None, 240, None, 170, 70, 70 / 170),
        (3, None, None, 0, 0, 300, -300, -1, None, None, None),
        (4, None, None, 0, 0, None, None, None, None, None, None),
    ),
    "brand_vs_forecast": (
        "true",
        (1, "Acme", 340, 270, 70, None),
        (1, "Bolt", 320, 50, 270, None),
        (2, "Acme", 120, 170, -50, -50 / 170),
        (2, "Bolt", 120, None, None, None),
    ),
    "slice_star": (
        "true",
        (1, 9, 660, 3, 4, 3, 320),
        (2, 5, 240, 2, 2, 1, 170),
        (3, 0, None, 0, 0, 3, 320),
        (4, 0, None, 0, 0, 0, None),
    ),
    "monthly_trend": (
        "view_id > 1 AND sales > 0 OR view_id = 4 AND month_number = 1",
        (2, 2009, 3, "March", ALMOST_100),
        (2, 2009, 7, "July", OVER_20),
        (2, 2009, 12, "December", 120),
        (3, 2008, 2, "February", 100),
        (3, 2008, 3, "March", 200),
        (4, 2008, 1, "January", None),
        (4, 2009, 1, "January", None),
    ),
    "dashboard_under_slicers": (
        "view_id = 2 AND visual IN ('kpi', 'product', 'matrix') OR view_id = 3 AND visual != 'trend'",
        (2, "kpi", "all", None, None, 240, 170),
        (2, "matrix", "12", 1, "Appliances", ALMOST_100, None),
        (2, "matrix", "13", 3, "Appliances", OVER_20, None),
        (2, "matrix", "901", 4, "Phones", 120, None),
        (2, "product", "2", None, None, 120, None),
        (2, "product", "3", None, None, 120, None),
        (3, "kpi", "all", None, None, None, None),
    ),
    "sales_by_colour": (
        "true",
        (None, 1, 5, 7, 320),
        ("White", 1, 2, 2, 220),
        ("X1 Blue", 1, 2, 4, 120),
    ),
    "top_product_families": (
        "true",
        (1, "Bolt Phone P2 Black", 1, 320, 320 / 660),
        (2, "Acme Fridge X1", 1, 220, 220 / 660),
        (3, "Acme Fridge", 1, 120, 120 / 660),
    ),
    "customer_quarter_matrix": (
        "customer_key = 11 OR quarter IS NULL AND category IS NULL",
        (11, 1, "Lee, Sam (11011)", None, None, 120),
        (11, 1, "Lee, Sam (11011)", None, "Appliances", 120),
        (11, 1, "Lee, Sam (11011)", 1, None, 120),
        (11, 1, "Lee, Sam (11011)", 1, "Appliances", 120),
        (12, 3, "Unknown 11012", None, None, ALMOST_100),
        (13, 4, "Ito, Ren", None, None, OVER_20),
        (901, 2, "Business cs2", None, None, 120),
    ),
    "forecast_variance_subtotals": (
        "brand IS NULL AND (year = 2009 OR country_region IS NULL)",
        (None, None, None, 660, 320, 340, None),
        (2008, None, None, 300, None, None, None),
        (2009, None, None, 360, 320, 40, 0.125),
        (2009, "Germany", None, 240, 170, 70, 70 / 170),
        (2009, US, None, 120, 150, -30, -0.2),
    ),
    "base_measures_cube": (
        "year IS NULL AND (country_region IS NULL OR brand IS NULL)",
        (None, None, None, 660, 13, 9, 6),
        (None, None, "Acme", 340, 6, 4, 4),
        (None, None, "Bolt", 320, 7, 5, 2),
        (None, "Germany", None, 240, 7, 5, 3),
        (None, US, None, 420, 6, 4, 3),
    ),
    "country_vs_forecast": (
        "true",
        ("Germany", 240, None, 170, 70, 70 / 170, None),
        (US, 120, 300, 150, -30, -0.2, True),
    ),
    "revenue_concentration": (
        "true",
        ("All", 4, 360, 1),
        (BUSINESS, 1, 120, 1 / 3),
        ("Individual", 3, 240, 2 / 3),
        ("Top 10", 4, 360, 1),
    ),
    "demographic_sales": (
        "education IN ('Not Applicable', 'Unknown')",
        (BUSINESS, "Not Applicable", "Not Applicable", 2, 5, 320, 320 / 660),
        ("Individual", "Unknown", "Manual", 1, 1, 120, 120 / 660),
        ("Individual", "Unknown", "Unknown", 1, 1, ALMOST_100, 99.9999 / 660),
    ),
    "classification_crosscheck": (
        "true",
        (BUSINESS, False, 2, 900, 901, True, False),
        ("Individual", False, 1, 12, 12, False, False),
        ("Individual", True, 3, 10, 13, True, False),
    ),
    "stale_dimension_orphans": (
        "record_no <= 7",
        (4, date(2009, 2, 28), 120, True, False, True, True),
        (5, date(2009, 3, 15), ALMOST_100, True, True, True, True),
        (6, date(2009, 7, 4), OVER_20, True, True, True, True),
        (7, date(2009, 12, 31), 40, True, False, True, True),
    ),
    "dedup_forecast_error": (
        "true",
        ("deduplicate", 3, (20 / 100 + 50 / 50 + 50 / 170) / 3),
        ("keep", 3, (20 / 100 + 50 / 50 + 50 / 170) / 3),
    ),
    "dependency_violations": ("true", ("city_state", "Columbus", 2, 4)),
    "dependency_strength": (
        "determinant = 'city' AND dependent IN ('continent', 'customer_name', 'state_province', 'brand')",
        ("city", "brand", 9, 3, 2, False),
        ("city", "continent", 9, 0, 0, True),
        ("city", "customer_name", 3, 0, 0, True),
        ("city", "state_province", 9, 1, 1, False),
    ),
    "null_profile": (
        "null_count > 0",
        ("sales_extract", "customer_name", 9, 6, 66.7),
        ("sales_extract", "education", 9, 7, 77.8),
        ("sales_extract", "occupation", 9, 6, 66.7),
    ),
    "cardinality_profile": (
        "column_name IN ('brand', 'net_price')",
        ("forecast_extract", "brand", "string", 3),
        ("sales_extract", "brand", "string", 2),
        ("sales_extract", "net_price", "decimal(18,4)", 6),
    ),
    "column_equality": ("equal_rows > 0", ("color", "subcategory", 9, 9, 100, True)),
    "column_domains": (
        "column_name IN ('brand', 'education')",
        ("brand", "Acme", 1, 4),
        ("brand", "Bolt", 2, 5),
        ("education", "Bachelors", 1, 1),
        ("education", "Graduate", 2, 1),
    ),
    "date_coverage": ("true", (date(2008, 2, 29), date(2009, 12, 31), 6, 731, 725)),
    "forecast_profile": ("true", (4, "2009", 2, 3, 320)),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("worked"),
        sales_extract=SHOP_SALES,
        forecast_extract=SHOP_FORECAST,
        slicer_choices=VIEWS,
        colour_words=[("White",), ("Blue",), (" X1 Blue",), ("lack",)],
    )

    def run_job(name, job):
        return rows(job(spark, data_dir).filter(EXAMPLES[name][0]))

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name, job)
            for name, job in discover_jobs().items()
            if name in EXAMPLES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_results(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][1:]
    ]
    assert results[name].result() == expected


def test_purchase_concentration_top_two_quarters_with_tied_peak(spark, tmp_path):
    sales = [
        line(day, price=price)
        for day, price in {"1/1/2009": 10, "4/1/2009": 35, "9/30/2009": 35}.items()
    ]
    result_df = discover_jobs()["purchase_concentration"](
        spark, write_inputs(tmp_path, sales_extract=with_record_numbers(sales))
    )
    assert rows(result_df) == [(10, 2009, "Individual", 80, 3, 2, 70 / 80)]


def test_deduplication_changes_forecast_error(spark, tmp_path):
    sales = with_record_numbers([line(price="45")] * 2)
    data_dir = write_inputs(
        tmp_path, sales_extract=sales, forecast_extract=SHOP_FORECAST[:1]
    )
    assert rows(discover_jobs()["dedup_forecast_error"](spark, data_dir)) == [
        ("deduplicate", 1, 0.25),
        ("keep", 1, 0.5),
    ]

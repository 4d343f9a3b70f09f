"""Shared Spark session and input directory fixtures."""

import os

import pytest

from tallystar.loading.full_load import load_extracts
from tallystar.session import get_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated_dir(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return f"{tables_root}/sf0.1"


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("shop"),
        sales_extract=samples.SHOP_SALES,
        forecast_extract=samples.SHOP_FORECAST,
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_inputs(
        tmp_path_factory.mktemp("empty"), slicer_choices=[{"view_id": 1}]
    )


@pytest.fixture(scope="session")
def shop_location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("star"))


@pytest.fixture(scope="session")
def shop_star(spark, shop_dir, shop_location):
    """Return the published star schema for the sample shop. Tests that modify it must use a copy."""
    return load_extracts(spark, shop_dir, shop_location, csv=True, database="shop")

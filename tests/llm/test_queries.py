"""Tests that the built-in jobs match their SQL definitions and that JVM-only jobs avoid Python operators."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tallystar.llm import queries
from tallystar.sql_definitions import get_sql_definition
from tests.helpers import assert_tables_equal, physical_plan


@pytest.mark.parametrize(
    "job",
    [queries.jaccard_groups, queries.benchmark_overlap, queries.repeated_passages],
)
def test_job_matches_sql_definition(spark, generated_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{generated_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(
            job(spark, generated_dir).toArrow(),
            connection.sql(get_sql_definition(job)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "job", [queries.url_verdicts, queries.secret_spans, queries.benchmark_overlap]
)
def test_physical_plans_have_no_python_operators_or_cross_joins(
    spark, generated_dir, job, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(physical_plan(writer._df))
        or original_write(writer, path),
    )
    plans.append(physical_plan(job(spark, generated_dir)))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]

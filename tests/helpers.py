"""Reading results, and comparing them with DuckDB's."""

import math

import duckdb

from tallystar.sources.extracts import SCHEMAS, input_path


def rows(df):
    """The rows of a DataFrame as sorted tuples."""
    return arrow_rows(df.toArrow())


def arrow_rows(table):
    def order(row):
        return [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=order)


def run_duckdb(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Two Arrow tables hold the same rows; only floating-point values may differ, by rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(arrow_rows(actual), arrow_rows(expected)):
        assert all(map(_values_equal, found, wanted)), f"{found} != {wanted}"


def _values_equal(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

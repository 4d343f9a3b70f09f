"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored in ``sql/<job name>.sql`` next to its module. The queries share no logic
with the Spark code, and the tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's query over views named after the input tables, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    """Prefix ``query`` with the CTEs shared by all definitions, such as ``valid_lines``."""
    shared_ctes = (files("tallystar") / "shared_relations.sql").read_text("utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"

"""Registry of queries by name, with their reference implementations in DuckDB SQL.

The SQL favours simplicity over scalability. It provides an independent implementation that the tests compare the Spark
jobs against, and expects the input tables to be registered as views. A file can start with
``-- uses: a, b`` to include other files as CTEs.
"""

from collections.abc import Callable
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame

from squarebook.queries import (
    alerts,
    feeds,
    lateness,
    ledger,
    positions,
    reconciliation,
    risk,
    streams,
    trades,
)

_MODULES = (
    feeds,
    trades,
    positions,
    reconciliation,
    lateness,
    risk,
    alerts,
    ledger,
    streams,
)
_SQL_FOLDER = files("squarebook.queries") / "sql"
_USES_DIRECTIVE = "-- uses:"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

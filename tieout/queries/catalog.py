"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tieout.queries import (
    bookkeeping,
    drills,
    intake,
    investigation,
    periods,
    predictions,
    reconciliation,
    recovery,
    replays,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reconciliation,
    intake,
    bookkeeping,
    drills,
    periods,
    investigation,
    recovery,
    replays,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return a DuckDB statement over the table views for each query expressible in plain SQL.

    Each is read from NAME.sql next to its query and builds on the views in `books.sql`. They are
    written for clarity rather than scale and share no code with the queries. The tests use them
    as reference implementations.
    """
    shared_sql = files(__package__).joinpath("books.sql").read_text("utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}\nSELECT * FROM (\n{file.read_text('utf-8')})"
        for module in _QUERY_MODULES
        for file in sorted(files(module).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }

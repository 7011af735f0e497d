"""Reference implementations of the jobs, with default options, in plain DuckDB SQL.

The statements live in the ``sql`` folders next to the jobs. They are not built to scale and share no code
with the jobs; the tests compare their results. In a statement, ``@name`` expands to the query in ``name.sql``.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _files() -> dict[str, Traversable]:
    folders = (
        resources.files("crmweave") / package / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        for file in folder.iterdir()
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, both job queries and shared subqueries."""
    return sorted(_files())


def statement(name: str) -> str:
    """Load a query and expand its ``@name`` references. The query expects views named after the tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"(?<=\s)@([a-z_]+)", lambda match: f"(\n{statement(match[1])})", sql)

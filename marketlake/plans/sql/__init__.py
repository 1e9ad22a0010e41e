"""Reference SQL for the named queries, one DuckDB statement per file, over views named
after the raw tables. Tests run each statement beside its Spark query and compare rows."""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The reference SQL of one named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_query_sql() -> dict[str, str]:
    """Reference SQL of every named query that has one, by query name."""
    files = resources.files(__name__).iterdir()
    return {f.name[:-4]: f.read_text() for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".sql")}

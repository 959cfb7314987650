"""Reference SQL for the queries, as DuckDB SQL over views named after the
tables. Each file states what one query returns, independently of the
Spark plan, and the tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of <name>.sql."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )

"""Reference SQL (DuckDB dialect) stating what each relational job returns.

Each ``<job>.sql`` reads the corpus tables as views named after them and uses the jobs' default
parameters. The test suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

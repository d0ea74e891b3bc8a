"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``NAME.sql`` states in plain SQL what the job ``NAME`` returns with its
default parameters; ``_macros.sql`` holds the shared cleaning rules.  The
test suite runs them to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def macros() -> str:
    return resources.files(__name__).joinpath("_macros.sql").read_text()


def query(name: str) -> str:
    """The query text of job ``name``, without the macros."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def script(name: str) -> str:
    """Macros followed by the query: one DuckDB script."""
    return macros() + "\n" + query(name)

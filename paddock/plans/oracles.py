"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``<job>.sql`` file beside the job's code states in plain SQL over the
raw tables (``drivers``, ``constructors``, ``races``, ``race_results``,
``api_pages``) what the job of the same name returns.  The SQL is written for
DuckDB and is only used to test the Spark jobs; the jobs never run it.
"""

from __future__ import annotations

from importlib import resources

# Packages whose folders hold ``<job>.sql`` files next to the job's code.
PACKAGES = ["paddock.plans", "paddock.streaming"]


def _files() -> dict:
    out = {}
    for pkg in PACKAGES:
        try:
            folder = resources.files(pkg)
        except ModuleNotFoundError:
            continue
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p
    return out


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_files())


def sql(name: str) -> str:
    return _files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in available()}

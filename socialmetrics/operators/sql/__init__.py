"""DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file computes the result of the job of that name over the
input tables registered as views (``case_records``, ``municipality_population``,
``municipality_register``, ``view_requests``). The statements are written
independently of the Spark plans (plain GROUP BY and UNION ALL instead of
grouping sets) and serve as executable specifications in the tests.
"""

from __future__ import annotations

from importlib import resources


def statement(job: str) -> str:
    """The SQL text stating the result of ``job``."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )

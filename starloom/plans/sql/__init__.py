"""Plain SQL statements of what several jobs compute, for cross-checking.

Each ``<job>.sql`` file states, in portable SQL over the source tables
registered as views under their own names, the rows the job of the same
name returns.  They run on a single-node SQL engine over small tables and
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

"""Access to the SQL files kept beside the jobs in this folder.

Each ``<job>.sql`` file states, in plain SQL over the raw tables (registered as views
under their own names), what the job of the same name returns. Tests run it in DuckDB
and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files("civicpanel.plans").joinpath(f"{name}.sql").read_text()


def available_sql() -> list[str]:
    folder = resources.files("civicpanel.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

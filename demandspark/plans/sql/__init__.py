"""Plain SQL statements of what several jobs compute, used by the test suite to
check the Spark jobs against an independent engine (DuckDB) over the same tables.

``readings_views.sql`` holds the shared views (cleaned readings ``v``, the split
``sp`` with its ``sample`` column, and the hour/month/holiday mean model ``mb``);
every other file is one job's result, written against those views.  A job file
starts with ``SELECT`` or with ``WITH`` (its own views follow the shared ones).
"""

from __future__ import annotations

from importlib import resources

SHARED = "readings_views"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the job statements in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != SHARED)


def statement(name: str) -> str:
    """The complete statement for job ``name``, with the shared views prepended."""
    body = _read(name).strip().rstrip(";")
    shared = _read(SHARED).strip().rstrip(";")
    head = body.lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH {shared},\n{head[4:].lstrip()}"
    return f"WITH {shared}\n{body}"

"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each ``<query>.sql`` file states what one job returns, independently of the
Spark code, and serves as its test oracle.  A file's first line names the
typed inputs it reads (``-- inputs: trips, stations``); the typing of those
inputs is shared and lives in ``typed_<input>.sql``.  :func:`reference_sql`
joins both into one self-contained statement per query.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _compose(body: str) -> str:
    first, _, rest = body.partition("\n")
    m = re.match(r"--\s*inputs:\s*(.*)", first.strip())
    if not m:
        return body
    inputs = [x.strip() for x in m.group(1).split(",") if x.strip()]
    if not inputs:
        return rest
    ctes = ",\n".join(f"{name} AS (\n{_read(f'typed_{name}.sql').strip()}\n)" for name in inputs)
    rest = rest.lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def typed_input_sql(name: str) -> str:
    """The SELECT that types one raw input (trips, stations, bikes or weather)."""
    return _read(f"typed_{name}.sql").strip()


def query_body_sql(name: str) -> str:
    """A query's own SQL without the typed inputs it reads."""
    return _read(f"{name}.sql").partition("\n")[2]


def reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("typed_"):
            out[name[:-4]] = _compose(entry.read_text(encoding="utf-8"))
    return out

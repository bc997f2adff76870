"""DataFrame-to-DataFrame transforms; none collects data to the driver.

``sql/`` holds, for jobs whose result plain SQL can state, that statement
over the named input tables; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL statement of its result over the input tables."""
    folder = resources.files(__name__).joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out

"""SQL statements of what some jobs return, kept as ``.sql`` files beside the job code.

Each file is named for the job it states and is written for DuckDB over views
named like the input tables. The tests run the job on Spark and the SQL on
DuckDB and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["cadastra.plans", "cadastra.operators"]


def result_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

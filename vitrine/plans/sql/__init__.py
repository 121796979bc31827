"""Reference SQL for the reports: each file states what one query returns.

The files are plain SQL over the feed tables, registered as views under their
table names, for an independent engine (DuckDB in the tests) to evaluate. They
spell out each result the slow, obvious way (window numbering, arg_max, one
pass per rule) so that the Spark plans can be checked against them.
"""

from __future__ import annotations

from importlib import resources


def sql_files(package: str) -> dict[str, str]:
    """Query name -> SQL text for every query file of a package.

    {warehouse} in a file stands for the common table expressions of the six
    warehouse tables, which are kept in _warehouse.sql.
    """
    warehouse = resources.files(__name__).joinpath("_warehouse.sql").read_text(encoding="utf-8").strip()
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8").replace("{warehouse}", warehouse)
    return dict(sorted(out.items()))


def reference_sql() -> dict[str, str]:
    """The SQL of every query over the feed that has a reference file."""
    return sql_files(__name__)

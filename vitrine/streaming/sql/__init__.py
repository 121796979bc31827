"""Reference SQL for the streaming jobs: each file states what one job ends with.

The files are plain SQL over the feed tables, registered as views under their
table names, for an independent engine (DuckDB in the tests) to evaluate. They
spell out each result the slow, obvious way (window numbering, arg_max, one
pass per rule) so that the Spark plans can be checked against them.
"""

from __future__ import annotations

from vitrine.plans.sql import sql_files


def reference_sql() -> dict[str, str]:
    """The SQL of every streaming query that has a reference file."""
    return sql_files(__name__)

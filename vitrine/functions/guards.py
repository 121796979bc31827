"""In-plan guards: make a lazy DataFrame fail when a data rule is broken.

A guard is an ordinary filter whose condition raises an error on the first row
that breaks the rule. It runs inside the same stage as the rows it checks, so a
query that must reject bad input pays no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataRuleViolation(RuntimeError):
    """A batch broke a rule that must reject it (NULL key, repeated key, orphan)."""


def fail_when(df: DataFrame, broken: Column, message: Column | str) -> DataFrame:
    """Return ``df`` unchanged, raising at execution time on a row where ``broken`` is true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(broken, F.raise_error(msg)).otherwise(F.lit(True)))

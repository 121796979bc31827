"""Estimated distinct counts per group, from one sketch per group.

The sketches are built before the shuffle and merged after it, so no key is
shuffled. A sketch keeps small groups' keys as they are and only then starts to
estimate, so one method serves groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^16 registers: a relative standard error of about 0.4 percent, 64 KB a group at most.
SKETCH_BITS = 16


def distinct_per_group(df: DataFrame, groups: Sequence[str], key: Column) -> DataFrame:
    """(groups..., rows, distinct) with ``distinct`` the estimated count of distinct non-NULL ``key``.

    Meant for few groups (batches, months). A struct key counts its NULL members as values.
    """
    hashed = F.when(key.isNotNull(), F.xxhash64(key))
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias("distinct"),
    )

"""Equal-width histograms of an integer column, per group, as a table.

Bins span each group's minimum to maximum. They are half-open except the last,
which is closed; a constant group widens its range by 0.5 on each side and
falls in the middle bin. Bin numbers are computed in exact integer arithmetic,
so a value lying on an edge always lands in the upper bin. Empty bins are
reported with a count of 0; groups without values report nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame, value: str, groups: Sequence[str], bins: int = 30
) -> DataFrame:
    """Counts per (groups..., bin) with bin edges ``lower`` and ``upper`` as doubles.

    The per-group range is a small aggregate (one row per group), joined back
    to the values; counting is a map-side combined aggregate on (group, bin).
    """
    groups = list(groups)
    v = F.col(value).cast("long")
    values = df.filter(F.col(value).isNotNull()).select(*groups, v.alias("__v"))
    ranges = values.groupBy(*groups).agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"))

    span = F.col("hi") - F.col("lo")
    offset = (F.col("__v") - F.col("lo")) * bins
    # floor(bins * (v - lo) / (hi - lo)) in exact integers; the maximum joins the last bin.
    index = F.when(
        span > 0, F.least(((offset - offset % span) / span).cast("long"), F.lit(bins - 1))
    ).otherwise(F.lit(bins // 2))
    # One range row per group (per extract here): bounded by the number of groups, so
    # it is broadcast and a group holding most of the values is not sent to one task.
    counted = (
        values.join(F.broadcast(ranges), groups)
        .select(*groups, index.cast("int").alias("bin"))
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    all_bins = ranges.select(*groups, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("lo").cast("double")
    width = (F.col("hi") - F.col("lo")).cast("double")
    i = F.col("bin").cast("double")
    lower = F.when(F.col("hi") > F.col("lo"), lo + i * width / bins).otherwise(lo - 0.5 + i / bins)
    upper = F.when(F.col("hi") > F.col("lo"), lo + (i + 1) * width / bins).otherwise(
        lo - 0.5 + i / bins + 1.0 / bins
    )
    return all_bins.join(counted, [*groups, "bin"], "left").select(
        *groups,
        F.col("bin").cast("int"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )

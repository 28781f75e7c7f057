"""Exact order statistics per group without gathering a group in one task.

``exact_rank_value`` finds the k-th smallest value of every group by histogram
refinement: each pass counts the values of every group's current range in a
fixed number of equal-width buckets (a map-side-combined aggregate), keeps the
bucket that holds rank k, and narrows the range to it.  Integer ranges shrink
by a factor of ``buckets`` per pass, so 64-bit values need at most a few passes;
the per-pass state is one row per group and the histogram at most ``buckets``
rows per group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_rank_value(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank: str = "lower_median",
    buckets: int = 4096,
) -> DataFrame:
    """Per group, the value of rank k among the non-null integer values of ``value``.

    ``rank='lower_median'`` uses k = (n + 1) div 2 (the lower middle value for an
    even count).  Groups without values get no row.  Returns ``groups..., value``.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("bigint").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.checkpoint(eager=True)
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    if rank == "lower_median":
        k = F.floor((F.col("_n") + 1) / 2)
    else:
        raise ValueError(rank)
    state = stats.select(*groups, "_lo", "_hi", k.cast("bigint").alias("_k")).checkpoint(eager=True)
    while not state.filter(F.col("_lo") < F.col("_hi")).isEmpty():
        span = (F.col("_hi") - F.col("_lo")).cast("decimal(20,0)") + 1
        width = F.ceil(span / buckets).cast("decimal(20,0)")
        st = state.withColumn("_w", width)
        # The state has one row per group; it is joined to the values by the
        # optimizer's choice (broadcast when small, as it is for few groups).
        inrange = vals.join(st, groups).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        bucket = F.floor((F.col("_v").cast("decimal(20,0)") - F.col("_lo")) / F.col("_w")).cast("bigint")
        hist = inrange.groupBy(*groups, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        chosen = (
            hist.join(st, groups)
            .filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
            .select(
                *groups,
                (F.col("_lo") + F.col("_b") * F.col("_w")).cast("bigint").alias("_lo"),
                F.least(F.col("_hi"), (F.col("_lo") + (F.col("_b") + 1) * F.col("_w") - 1).cast("bigint")).alias("_hi"),
                (F.col("_k") - (F.col("_cum") - F.col("_c"))).cast("bigint").alias("_k"),
            )
        )
        state = chosen.checkpoint(eager=True)
    return state.select(*groups, F.col("_lo").alias("value"))

"""Order-dependent operators that stay parallel when a key is hot.

A window partitioned by key sends every row of a key to one task; when one key
holds a large share of the rows that task is a straggler that must buffer the
whole group.  Two ways around it are used here:

* ``with_position`` sorts by ranges, which splits a hot key across tasks, and
  numbers the rows of each range from the size of those before it.
* ``beside`` and ``over_newer`` cut the order of each key into slices, for
  example hours.  Spark's own windows run within a key and slice, and what has
  to cross from one slice to another comes from a summary with one row per key
  and slice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.session import checkpoint_root
from cdcflow.sources.sinks import stored

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits
HOUR_MS = 3_600_000


def _sort_expr(spec) -> Column:
    if isinstance(spec, Column):
        return spec
    name, _, direction = str(spec).partition(" ")
    c = F.col(name)
    return c.desc_nulls_last() if direction.lower() == "desc" else c.asc_nulls_first()


def _materialized(df: DataFrame) -> DataFrame:
    """Write the (narrow) input once to the shared checkpoint folder.

    A range exchange samples its input in a separate job before shuffling it,
    which would otherwise evaluate the input plan - JSON parsing included -
    twice.  The checkpoint also cuts the lineage, so a lost executor only
    re-reads these files.  Callers whose input comes straight out of a
    shuffle skip it: the sampling job then re-reads the shuffle output.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _range(df: DataFrame, exprs: list, partitions: int | None) -> DataFrame:
    """Range-partition by ``exprs``; without an explicit count, adaptive execution
    sizes (and coalesces) the ranges from the data."""
    if partitions:
        return df.repartitionByRange(partitions, *exprs)
    return df.repartitionByRange(*exprs)


def with_position(
    df: DataFrame,
    order: Sequence | str,
    name: str = "position",
    partitions: int | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (``"col"`` or ``"col desc"``),
    restarting at 1 in every ``group`` when one is given.

    Rows are range-partitioned and sorted, then numbered inside each partition
    by ``monotonically_increasing_id``; the per-partition counts (one row per
    partition and group) give each partition's starting position.  The
    numbered rows are checkpointed first so that the count and the numbering
    see the same partitioning.  Rows that tie in ``order`` get consecutive
    positions.
    """
    if isinstance(order, (str, Column)):
        order = [order]
    group = list(group)
    exprs = [F.col(g).asc_nulls_first() for g in group] + [_sort_expr(o) for o in order]
    numbered = (
        _range(_materialized(df), exprs, partitions)
        .sortWithinPartitions(*exprs)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS))
        .checkpoint(eager=True)
    )
    # Rows of one group inside a partition are contiguous, so the first
    # record index of the group there is its local starting point.
    idx = F.col("_mid") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    counts = numbered.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(idx).alias("_first")
    )
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", *group, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    # Without groups the table has one row per partition and is broadcast; with
    # groups its size follows the group count, and the join is left to AQE's
    # runtime size check.
    out = numbered.join(starts if group else F.broadcast(starts), ["_part", *group])
    pos = F.col("_start") + (idx - F.col("_first")) + 1
    return out.withColumn(name, pos.cast("bigint")).drop("_mid", "_part", "_start", "_first")


def slices(column: str, width: int) -> Column:
    """Slices of equal width along an integer column; rows without a value form the lowest slice."""
    return F.coalesce(F.floor(F.col(column) / width), F.lit(-(1 << 62)))


def _ascending(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def beside(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cut: Column, column: str, name: str, before: bool = False
) -> DataFrame:
    """Add the value of ``column`` in the next row of the key (``before``: in the previous one).

    Rows are ordered by ``order``, ascending, nulls first.  ``cut`` gives each row
    its slice; it must not be null nor fall along that order.  Keys hold no
    nulls.  Rows that tie completely are in any order, as with ``lead``.
    """
    keys = list(keys)
    rows = stored(df.withColumn("_slice", cut), "slices")
    value, place = F.struct(column), F.struct(*order)
    step, edge = (F.lag, F.max_by(value, place)) if before else (F.lead, F.min_by(value, place))
    summary = rows.groupBy(*keys, "_slice").agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_slice")
    summary = summary.select(*keys, "_slice", step("_edge").over(across).alias("_across"))
    within = Window.partitionBy(*keys, "_slice").orderBy(*_ascending(order))
    rows = rows.withColumn("_within", step(value).over(within)).join(summary, [*keys, "_slice"])
    return rows.select(*df.columns, F.coalesce("_within", "_across")[column].alias(name))


def over_newer(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cut: Column, column: str, name: str, how: str = "min", own: bool = False
) -> DataFrame:
    """Add the least value or the sum of ``column`` over the newer rows of each key.

    Newer rows are strictly greater in ``order`` (nulls lowest); with ``own``, the
    row itself and its ties count too.  ``cut`` and keys are as in ``beside``.
    Nulls are ignored; without any value the result is null.
    """
    keys, total = list(keys), {"min": F.min, "sum": F.sum}[how]
    rows = stored(df.withColumn("_slice", cut), "slices")
    summary = rows.groupBy(*keys, "_slice").agg(total(column).alias("_total"))
    across = Window.partitionBy(*keys).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_slice", total("_total").over(across).alias("_across"))
    group = Window.partitionBy(*keys, "_slice")
    # Ties share a rank, so a range up to the rank before leaves all of them out.
    rows = rows.withColumn("_rank", F.rank().over(group.orderBy(*(F.col(c).desc_nulls_last() for c in order))))
    within = total(column).over(group.orderBy("_rank").rangeBetween(Window.unboundedPreceding, 0 if own else -1))
    rows = rows.withColumn("_within", within).join(summary, [*keys, "_slice"])
    both = F.least("_within", "_across") if how == "min" else F.coalesce(F.col("_within") + F.col("_across"), "_within", "_across")
    return rows.select(*df.columns, both.alias(name))

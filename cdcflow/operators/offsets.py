"""Which offsets of a topic are done, as spans.

Offsets are cut into blocks, and a span is a stretch without gaps within one.  A
stream that has followed a partition without gaps needs one row per block, a
small part of what it landed, and a lookup joins on the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
_BLOCK = ["topic", "partition", "block"]


def _in_blocks(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("offset") / BLOCK))


def spans(records: DataFrame) -> DataFrame:
    """``topic, partition, block, first, last`` of every stretch of offsets in some records; repeats count once."""
    offsets = _in_blocks(records.select("topic", "partition", "offset").distinct())
    place = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("offset"))
    stretches = offsets.withColumn("stretch", F.col("offset") - place).groupBy(*_BLOCK, "stretch")
    return stretches.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("stretch")


def outside(records: DataFrame, done: DataFrame) -> DataFrame:
    """The records whose offset is in none of the spans."""
    r, d = _in_blocks(records).alias("r"), done.alias("d")
    same = [F.col(f"r.{c}") == F.col(f"d.{c}") for c in _BLOCK]
    inside = F.col("r.offset").between(F.col("d.first"), F.col("d.last"))
    return r.join(d, [*same, inside], "left_anti").select(*records.columns)

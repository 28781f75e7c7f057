"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.store import stored


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Move each node's larger (or not larger) neighbours to the smallest node that it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("top"))
    moved = around.where("b > a" if larger else "true").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("top").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The columns ``id`` and ``component``, the smallest id that links lead to.

    ``links`` has the columns ``a`` and ``b``, in either order.  Ids without a
    link to another id get no row.  Every round hangs nodes below smaller
    ones; when a round changes nothing, each component is a star around its
    smallest id.  The number of rounds grows with the logarithm of the longest
    path, and no node's neighbours are ever gathered in one place.
    """
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before, now = None, mark(links)
    while before != now:
        links = stored(_hang(_hang(links, True), False), "links")
        before, now = now, mark(links)
    tops = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(tops)

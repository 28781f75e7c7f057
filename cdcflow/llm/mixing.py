"""Interleave documents of several sources so that every stretch holds the target mix.

The places of the mix are parted in two again and again, until each source has
its own: of n places that a group of sources has, its first part gets n times
its share, rounded.  So the place of any piece of a source follows from its
number and the exact weights alone, however long the mix is.  The two lightest
groups are parted last, so the groups above a source grow at least like
Fibonacci numbers, and the roundings on its way add up to less than two
pieces.  A piece is half a block: every source stays within one block of its
target at every point, for as long as no source has run out.

Everything that touches documents is built from Spark's own functions.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.store import stored

#: Documents in a block, places of which a source without a weight gets one, documents numbered by one task at a time.
BLOCK, PERIOD, BUCKET = 16, 1000, 4096
#: The sum of all weights as whole numbers.
WHOLE = 10**10

_ROUTE = "array<struct<own: bigint, both: bigint, first: boolean>>"


def routes(weights: list[int]) -> list[list[tuple[int, int, bool]]]:
    """The groups above each source, from the smallest: the part's own weight, that of both parts, and whether it is the first."""
    found = [[] for _ in weights]
    groups = [(weight, k, [k]) for k, weight in enumerate(weights)]
    heapq.heapify(groups)
    for number in range(len(weights), 2 * len(weights) - 1):
        parts = heapq.heappop(groups), heapq.heappop(groups)
        both = parts[0][0] + parts[1][0]
        for part in parts:
            for k in part[2]:
                found[k].append((part[0], both, part is parts[0]))
        heapq.heappush(groups, (both, number, parts[0][2] + parts[1][2]))
    return found


def place_of(nth: Column, route: Column | str) -> Column:
    """The place in the mix of a source's piece, both counted from zero."""

    def up(n: Column, step: Column) -> Column:
        middle = (n.cast("decimal(19,0)") * 2 + 1).cast("decimal(20,0)") * step["both"].cast("decimal(11,0)")
        twice = (step["own"] * 2).cast("decimal(12,0)")
        return F.when(step["first"], F.call_function("div", middle + twice - 1, twice) - 1).otherwise(F.call_function("div", middle, twice))

    return F.aggregate(route, nth.cast("bigint"), up)


def turns(parts: DataFrame) -> DataFrame:
    """The places of each source's pieces within one period, for weights that are whole numbers.

    ``parts`` has one row per source: ``source`` and ``parts``, its number of
    places, at least one.  The result adds ``places``, an array of as many
    places counted from zero, and ``period``, the sum of all parts.
    """
    rows = parts.select("source", "parts").collect()
    found = routes([row["parts"] for row in rows])
    made = parts.sparkSession.createDataFrame([(*row, route) for row, route in zip(rows, found)], f"source {parts.schema['source'].dataType.simpleString()}, parts bigint, route {_ROUTE}")
    places = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda n: place_of(n, F.col("route")))
    return made.select("source", "parts", places.alias("places"), F.lit(sum(row["parts"] for row in rows)).alias("period"))


def whole_weights(weights: list[float | None], period: int = PERIOD) -> list[int]:
    """Weights as whole numbers; a source without a weight gets one place in a period."""
    known = [max(0.0, float(weight or 0)) for weight in weights]
    total = sum(known)
    return [max(1, round(WHOLE * (weight / total if weight else 1 / period))) for weight in known]


def mix(docs: DataFrame, weights: DataFrame | None = None, block: int = BLOCK, period: int = PERIOD) -> DataFrame:
    """The documents with their ``place`` in the mix and their ``turn``, as ``placed`` finds them.

    Columns with one of these names are replaced.
    """
    return placed(docs.drop("place", "turn"), weights, block, period).select("doc.*", "place", "turn")


def placed(docs: DataFrame, weights: DataFrame | None = None, block: int = BLOCK, period: int = PERIOD) -> DataFrame:
    """Each document as a struct ``doc``, its ``place`` in the mix and its ``turn`` within a piece of half a block.

    Sorting by both gives the mix.  ``weights`` has ``source`` and ``weight``;
    without it, or for a source that it lacks, the weight is the square root
    of the source's number of documents, or one place in ``period``.  A block
    has two documents or more.  No document is left out or repeated: a source that runs out leaves its places empty.
    Documents of a source follow in an order drawn from a hash of their id and
    text.  A null source counts as a source of its own.
    """
    lot = F.xxhash64("doc_id", "text")
    sizes = stored(docs.groupBy("source").agg(F.count("*").alias("size")), "source-sizes")
    if weights is None:
        weighed = sizes.select("source", F.sqrt("size").alias("weight"))
    else:
        given = weights.select(F.col("source").alias("name"), "weight")
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select("source", F.greatest("weight", F.lit(0)).alias("weight"))
    listed = weighed.collect()
    found = routes(whole_weights([row["weight"] for row in listed], period))
    ways = docs.sparkSession.createDataFrame([(row["source"], route) for row, route in zip(listed, found)], f"name {docs.schema['source'].dataType.simpleString()}, route {_ROUTE}")
    plan = stored(ways.join(sizes, F.col("name").eqNullSafe(F.col("source"))).drop("source"), "routes")

    bucket = F.floor((F.col("lot") / 2.0**64 + 0.5) * F.ceil(F.col("size") / BUCKET))
    rows = docs.select(F.struct("*").alias("doc"), "source", lot.alias("lot"))
    sized = plan.select("name", "size")
    rows = rows.join(sized, F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", bucket).drop("name", "size")
    counted = docs.select("source", lot.alias("lot")).join(sized, F.col("source").eqNullSafe(F.col("name"))).groupBy("name", bucket.alias("part")).count()
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(counted.select("name", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "buckets")

    number = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("lot")) - 1
    rows = rows.withColumn("number", number)
    rows = rows.join(counted, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part"))).drop("name")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
    at = F.col("before") + F.col("number")
    piece = max(1, block // 2)
    return rows.select("doc", place_of(F.floor(at / piece), "route").alias("place"), (at % piece).cast("int").alias("turn"))

"""Follow chains of primary-key changes to each original key's final key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect
from cdcflow.operators.replica import newest_per_key
from cdcflow.session import checkpoint_root


def key_change_edges(events: DataFrame, dialect: Dialect) -> DataFrame:
    """One edge ``id -> next_id`` per key: its newest key-changing update."""
    moved = events.filter(
        (F.col("op") == "u")
        & F.col("before_id").isNotNull()
        & F.col("after_id").isNotNull()
        & (F.col("before_id") != F.col("after_id"))
    )
    edges = moved.select(F.col("before_id").alias("id"), F.col("after_id").alias("next_id"), *dialect.order)
    return newest_per_key(edges, dialect.order).select("id", "next_id")


def follow(edges: DataFrame) -> DataFrame:
    """Walk from every ``id`` along ``id -> next_id`` edges, of which each id has one at most.

    Each step appends to a walk the walk that begins where it ends, which
    doubles its length, so a chain of n edges takes about log2(n) joins.  Walks
    that end are whole.  Those that lead into a cycle never end; they are
    ``endless``, stop somewhere on the cycle and have gone round it.
    Returns ``id, last_id, hops, lowest`` (the smallest id on the walk) and ``endless``.
    """
    walks = edges.select(
        "id", F.col("next_id").alias("last_id"), F.lit(1).cast("bigint").alias("hops"), F.least("id", "next_id").alias("lowest")
    )
    length, before = 1, None
    while True:
        ahead = walks.toDF("last_id", "ahead_id", "ahead_hops", "ahead_lowest")
        longer = walks.join(ahead, "last_id", "left").select(
            "id",
            F.coalesce("ahead_id", "last_id").alias("last_id"),
            (F.col("hops") + F.coalesce("ahead_hops", F.lit(0))).alias("hops"),
            F.least("lowest", "ahead_lowest").alias("lowest"),
            F.col("ahead_id").isNotNull().alias("endless"),
        ).checkpoint(eager=True)
        length, going = 2 * length, longer.where("endless").count()
        # Walks that end grow fewer with each step.  Once their number stands
        # still, all that go on lead into cycles, each shorter than that number.
        if not going or (going == before and length >= going):
            return longer
        walks, before = longer.drop("endless"), going


def resolve_key_chains(events: DataFrame, dialect: Dialect) -> DataFrame:
    """``id, final_id, hops`` for every key with an outgoing edge.

    A chain stops at a key without an edge, or before it would come to a key
    for the second time.
    """
    checkpoint_root(events.sparkSession)
    return resolve_chains(key_change_edges(events, dialect).checkpoint(eager=True))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """``id, final_id, hops`` for edges ``id -> next_id``, of which each id has one at most."""
    walks = follow(edges)
    ended = walks.where("not endless").select("id", F.col("last_id").alias("final_id"), F.col("hops").cast("int"))
    endless = walks.where("endless")
    if endless.isEmpty():
        return ended
    # Every key of a cycle is where the walk of another one stopped.  A chain that
    # enters the cycle there goes round it once, up to the key before the entry.
    on_cycle = endless.join(endless.select(F.col("last_id").alias("id")).distinct(), "id", "left_semi").select("id", "lowest")
    sizes = on_cycle.groupBy("lowest").agg(F.count("*").alias("size"))
    around = on_cycle.join(sizes, "lowest").select(F.col("id").alias("next_id"), "size")
    around = edges.join(on_cycle, "id", "left_semi").join(around, "next_id").select(F.col("next_id").alias("entry"), F.col("id").alias("final_id"), "size")
    around = around.checkpoint(eager=True)
    leading = edges.join(endless, "id", "left_semi").join(on_cycle, "id", "left_anti")
    entries = follow(leading).select("id", F.col("last_id").alias("entry"), "hops")
    entries = entries.union(around.select("entry", "entry", F.lit(0).cast("bigint")))
    looped = entries.join(around, "entry").select("id", "final_id", (F.col("hops") + F.col("size") - 1).cast("int").alias("hops"))
    return ended.union(looped)

"""A replica that late events cannot spoil and whose delete markers are forgotten after a while.

Events arrive in minute batches.  A marker is kept until the newest event seen is
more than the horizon ahead of it.  Within the horizon the replica is right
however late events arrive.  An event older than that meets no marker that could
rule it out, so it is set aside unless its key still has a row to compare with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.operators.replica import DELETE, newest_per_key

MINUTE_MS = 60_000


def merge_with_horizon(events: DataFrame, order: Sequence[str], horizon_ms: int) -> DataFrame:
    """Replay events in minutes of arrival; one row per key: ``id, kept, set_aside``.

    ``events`` has ``id, op, ts_ms_cdc, partition, create_time_ms`` and the columns of
    ``order``, in which the newest event of a key is the greatest.  ``kept`` is the event
    that wrote the key's row or marker, null if neither is left; ``set_aside``
    lists the events that came too late.  Events without an arrival time are
    left out.  A key's batches are folded in one place: one event per minute
    remains of each, so their number is bounded by time, not by the data.
    """
    time = F.coalesce("ts_ms_cdc", "create_time_ms")
    minute = F.floor(F.col("create_time_ms") / MINUTE_MS)
    events = events.where("create_time_ms is not null").withColumns({"minute": minute, "time": time})
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    newest = events.groupBy("minute").agg(F.max("time").alias("newest"))  # one row per minute
    limits = newest.select("minute", (F.max("newest").over(upto) - horizon_ms).alias("limit_before"))
    last = newest.agg((F.max("newest") - horizon_ms).alias("last_limit"))

    batches = newest_per_key(events, order, ["id", "minute"]).join(limits, "minute")
    event = F.struct(F.struct(*order).alias("place"), "op", "time", "ts_ms_cdc", "partition", "offset")
    batches = batches.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("minute", "limit_before", event.alias("event")))).alias("batches"))
    kind = batches.schema["batches"].dataType.elementType["event"].dataType
    start = F.struct(F.lit(None).cast(kind).alias("kept"), F.array().cast(f"array<{kind.simpleString()}>").alias("set_aside"))

    def expired(kept: Column, limit: Column) -> Column:
        return F.coalesce((kept["op"] == DELETE) & (kept["time"] < limit), F.lit(False))

    def apply(state: Column, batch: Column) -> Column:
        kept, new, limit = state["kept"], batch["event"], batch["limit_before"]
        gone = kept.isNull() | expired(kept, limit)
        late = gone & F.coalesce(new["time"] < limit, F.lit(False))
        left = F.when(~gone, kept)
        wins = F.when(gone, ~late).otherwise(new["place"] > kept["place"])
        aside = F.when(late, F.concat(state["set_aside"], F.array(new))).otherwise(state["set_aside"])
        return F.struct(F.when(wins, new).otherwise(left).alias("kept"), aside.alias("set_aside"))

    folded = batches.select("id", F.aggregate("batches", start, apply).alias("state")).crossJoin(F.broadcast(last))  # one row
    kept = F.when(~expired(F.col("state.kept"), F.col("last_limit")), F.col("state.kept"))
    return folded.select("id", kept.alias("kept"), "state.set_aside")

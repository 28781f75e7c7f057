"""Newest event per key and the merge of change events into a replica.

The replica keeps one row per live key: the row image of the key's newest
event plus lineage (log position, operation, source and capture times, the
landing offset and the apply time).  A merge does, per key,

    newest event per key;  match and 'd' -> delete;  match and not 'd' -> replace;
    no match and not 'd' -> insert;  no match and 'd' -> nothing

Plain Parquet has no row-level update, so a merge is expressed as an anti join
(rows whose key did not change) unioned with the new rows, and the result is
written to a new location.

"Newest" is a lexicographic maximum over the dialect's order columns (capture
time, then log position, then landing offset; nulls lowest).  It is computed
with ``max(struct(order..., payload...))``: a partial aggregate runs before the
shuffle, so a key that holds a large share of the rows still sends one row per
map task, and no group is ever collected in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect
from cdcflow.functions.times import unix_millis_now
from cdcflow.operators.flatten import image_columns

DELETE = "d"


def newest_per_key(events: DataFrame, order: Sequence[str], keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (descending, nulls lowest).

    Every other column is carried in the aggregated struct, after the order
    columns, so full ties resolve deterministically.
    """
    order = list(order)
    rest = [c for c in events.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_newest")
    out = events.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_newest")[c].alias(c) for c in order + rest])


def replica_columns(dialect: Dialect) -> list[str]:
    """The replica's public columns: key, row image, positions and lineage."""
    return ["id", *dialect.data_columns, *dialect.position_names, "cdc_operation", "ts_ms_sourcedb", "ts_ms_cdc"]


def stored_columns(dialect: Dialect) -> list[str]:
    """Everything a stored replica row carries (public columns plus merge state)."""
    return [
        *replica_columns(dialect),
        "source",
        "after_id",
        "payload",
        "offset",
        "partition",
        "create_time_ms",
        "arrival_minute",
        "ts_ms_replica",
    ]


_COMMENTS = {
    "id": "record key of the newest event",
    "cdc_operation": "operation of the event that wrote the row",
    "ts_ms_sourcedb": "source commit time, epoch ms",
    "ts_ms_cdc": "capture time, epoch ms",
    "ts_ms_replica": "time the row was applied, epoch ms",
    "source": "server, transaction and log position of the event that wrote the row",
    "payload": "after image as JSON text",
    "offset": "landing offset of the event that wrote the row",
    "arrival_minute": "UTC minute (epoch minutes) in which that event was landed",
}


def to_replica_rows(
    latest: DataFrame,
    dialect: Dialect,
    clock_ms: int | None = None,
    keep_markers: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Replica rows from newest events; deletes are dropped or kept as markers.

    ``extra`` columns (for example an arrival sequence used for ordering) are
    carried into the stored rows unchanged.
    """
    rows = latest if keep_markers else latest.filter(F.col("op") != DELETE)
    # Row images travel through the shuffle as their JSON text only and are
    # decoded here, once per surviving key.
    decoded = dict(image_columns(F.col("after_json"), dialect))
    cols: list[Column] = [F.col("id")]
    for c in dialect.data_columns:
        cols.append(F.when(F.col("op") != DELETE, decoded[c]).alias(c))
    cols += [F.col(c) for c in dialect.position_names]
    cols += [
        F.col("op").alias("cdc_operation"),
        F.col("ts_ms_sourcedb"),
        F.col("ts_ms_cdc"),
        F.col("source"),
        F.when(F.col("op") != DELETE, decoded["after_id"]).alias("after_id"),
        F.when(F.col("op") != DELETE, F.col("after_json")).alias("payload"),
        F.col("offset"),
        F.col("partition"),
        F.col("create_time_ms"),
        F.col("arrival_minute"),
        unix_millis_now(clock_ms).alias("ts_ms_replica"),
        *[F.col(c) for c in extra],
    ]
    out = rows.select(*cols)
    return out.select(
        *[F.col(c).alias(c, metadata={"comment": _COMMENTS[c]}) if c in _COMMENTS else F.col(c) for c in out.columns]
    )


def event_columns(dialect: Dialect) -> list[str]:
    """Event columns the merge reads."""
    return [
        "id",
        "op",
        "ts_ms_cdc",
        "ts_ms_sourcedb",
        "source",
        *dialect.position_names,
        "offset",
        "partition",
        "create_time_ms",
        "arrival_minute",
        "after_json",
    ]


def build_replica(
    events: DataFrame, dialect: Dialect, clock_ms: int | None = None, keep_markers: bool = False
) -> DataFrame:
    """Backfill: the replica implied by a whole event history (valid events)."""
    latest = newest_per_key(events.select(*event_columns(dialect)), dialect.order)
    return to_replica_rows(latest, dialect, clock_ms, keep_markers)


def merge_preview(events: DataFrame, dialect: Dialect, cutoff_ms: int) -> DataFrame:
    """What merging the events landed from a time on would do to the replica built from earlier ones.

    One row per key with a later event, with that event's ``op``, ``ts_ms_cdc``
    and ``offset``, and the ``action``: ``insert`` (no row, not 'd'), ``update``
    (row, not 'd'), ``delete`` (row, 'd') or ``discard`` (no row, 'd').  Both
    newest events of a key come from one aggregate over the events.
    """
    event = F.struct(*dialect.order, "op")
    newest = lambda landed: F.max(F.when(landed, event))
    landed = F.col("create_time_ms")
    keys = events.groupBy("id").agg(newest(landed < cutoff_ms).alias("earlier"), newest(landed >= cutoff_ms).alias("later"))
    has_row = F.coalesce(F.col("earlier.op") != DELETE, F.lit(False))
    action = F.when(F.col("later.op") != DELETE, F.when(has_row, "update").otherwise("insert")).otherwise(F.when(has_row, "delete").otherwise("discard"))
    return keys.where("later is not null").select("id", "later.op", "later.ts_ms_cdc", "later.offset", action.alias("action"))


def apply_changes(
    replica: DataFrame, batch_events: DataFrame, dialect: Dialect, clock_ms: int | None = None
) -> DataFrame:
    """The merge statement: the batch's newest event per key replaces, inserts or deletes.

    Positions are not compared across batches: a later batch always wins, even
    with older events.  Rows of untouched keys pass through an anti join.
    """
    latest = newest_per_key(batch_events.select(*event_columns(dialect)), dialect.order)
    upserts = to_replica_rows(latest, dialect, clock_ms)
    kept = replica.join(latest.select("id"), "id", "left_anti")
    return kept.select(*upserts.columns).unionByName(upserts)


def merge_guarded(
    state: DataFrame,
    batch_events: DataFrame,
    dialect: Dialect,
    order: Sequence[str] | None = None,
    clock_ms: int | None = None,
) -> DataFrame:
    """Order-aware merge that keeps delete markers, so the result ignores batching.

    ``state`` holds stored rows including 'd' markers.  Only keys touched by the
    batch are re-ranked (their stored row competes with the batch's newest
    event); untouched rows pass through an anti join.  On a full tie the stored
    row wins, so replaying a batch changes nothing, not even the apply time.
    Any split of the events into batches, applied in any order, gives the same
    state.  ``order`` may lead with ``arrival_minute`` to make later arrivals win.
    """
    order = list(order or dialect.order)
    base = event_columns(dialect)
    extra = [c for c in order if c not in base]
    latest = newest_per_key(batch_events.select(*base, *extra), order)
    incoming = to_replica_rows(latest, dialect, clock_ms, keep_markers=True, extra=extra).withColumn("_stored", F.lit(0))
    touched = latest.select("id")
    stored = state.join(touched, "id", "left_semi").select(*incoming.columns[:-1]).withColumn("_stored", F.lit(1))
    winners = newest_per_key(stored.unionByName(incoming), [*order, "_stored"]).drop("_stored")
    untouched = state.join(touched, "id", "left_anti")
    return untouched.select(*winners.columns).unionByName(winners)


def newest_state(
    events: DataFrame, dialect: Dialect, order: Sequence[str] | None = None, clock_ms: int | None = None
) -> DataFrame:
    """Stored rows (markers kept) for a first batch, when there is no earlier state."""
    order = list(order or dialect.order)
    base = event_columns(dialect)
    extra = [c for c in order if c not in base]
    latest = newest_per_key(events.select(*base, *extra), order)
    return to_replica_rows(latest, dialect, clock_ms, keep_markers=True, extra=extra)


def live_rows(state: DataFrame) -> DataFrame:
    """Hide delete markers."""
    return state.filter(F.col("cdc_operation") != DELETE)

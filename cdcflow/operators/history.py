"""The landing table read as history: row versions, point-in-time states, net changes.

Versions get validity intervals from the next event of their key.  The next
event is found by windows over a key and an hour of capture time, so a key with
a very long history is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect
from cdcflow.operators import sequence
from cdcflow.operators.flatten import distinct_events
from cdcflow.operators.replica import DELETE, build_replica

DAY_MS = 86_400_000


def row_history(events: DataFrame, dialect: Dialect) -> DataFrame:
    """One row per non-delete event (identical rows once) with ``valid_from``/``valid_to``.

    ``valid_to`` is the capture time of the key's next event in newest-event
    order (any operation), null for the current version.
    """
    cols = list(dict.fromkeys(["id", "op", *dialect.order, *dialect.data_columns]))
    ev = distinct_events(events).select(*cols)
    hours = sequence.slices("ts_ms_cdc", sequence.HOUR_MS)
    scanned = sequence.beside(ev, ["id"], dialect.order, hours, "ts_ms_cdc", "next_ts_ms_cdc")
    versions = scanned.filter(F.col("op") != DELETE)
    return versions.select(
        "id",
        F.col("ts_ms_cdc").alias("valid_from"),
        F.col("next_ts_ms_cdc").alias("valid_to"),
        "op",
        *dialect.data_columns,
    )


def events_as_of(events: DataFrame, as_of_ms: int) -> DataFrame:
    """Events captured at or before ``as_of_ms`` (events without a capture time are left out)."""
    return events.filter(F.col("ts_ms_cdc").isNotNull() & (F.col("ts_ms_cdc") <= F.lit(as_of_ms)))


def state_as_of(events: DataFrame, dialect: Dialect, as_of_ms: int) -> DataFrame:
    """The replica as it stood at capture time ``as_of_ms``."""
    return build_replica(events_as_of(events, as_of_ms), dialect)


def changes_between(a: DataFrame, b: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Net change events from state ``a`` to state ``b``: 'c', 'd' or 'u' (null-safe compare).

    Both sides keep their full rows under ``_a`` and ``_b`` structs so callers can
    pick before/after columns.
    """
    keys, columns = list(keys), list(columns)
    left = a.select(*keys, F.struct(*columns).alias("_a"))
    right = b.select(*keys, F.struct(*columns).alias("_b"))
    j = left.join(right, keys, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col("_a")[c].eqNullSafe(F.col("_b")[c])
    op = F.when(F.col("_a").isNull(), "c").when(F.col("_b").isNull(), "d").when(~same, "u")
    return j.withColumn("op", op).filter(F.col("op").isNotNull())


def _epoch_day(d: date) -> int:
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp() // 86400)


def live_rows_by_day(events: DataFrame, dialect: Dialect, first_day: date, last_day: date) -> DataFrame:
    """Number of live keys at the last millisecond of every UTC day in the range.

    A version (non-delete event) is live from its capture time until the next
    event of its key.  Each version adds +1 on its first day and -1 on the day
    its successor arrives; a running sum over the days (a table of at most one
    row per day) gives the live count, exactly as a point-in-time state taken at
    each day's end would.
    """
    cols = list(dict.fromkeys(["id", "op", *dialect.order]))
    ev = events.filter(F.col("ts_ms_cdc").isNotNull()).select(*cols)
    hours = sequence.slices("ts_ms_cdc", sequence.HOUR_MS)
    scanned = sequence.beside(ev, ["id"], dialect.order, hours, "ts_ms_cdc", "next_ts_ms_cdc")
    versions = scanned.filter(F.col("op") != DELETE)
    plus = versions.select(F.floor(F.col("ts_ms_cdc") / DAY_MS).alias("day_no"), F.lit(1).alias("delta"))
    minus = versions.filter(F.col("next_ts_ms_cdc").isNotNull()).select(
        F.floor(F.col("next_ts_ms_cdc") / DAY_MS).alias("day_no"), F.lit(-1).alias("delta")
    )
    lo, hi = _epoch_day(first_day), _epoch_day(last_day)
    deltas = plus.unionByName(minus).groupBy("day_no").agg(F.sum("delta").alias("delta"))
    calendar = events.sparkSession.range(lo, hi + 1).select(F.col("id").alias("day_no"), F.lit(0).alias("delta"))
    per_day = deltas.unionByName(calendar).groupBy("day_no").agg(F.sum("delta").alias("delta"))
    w = Window.orderBy("day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.withColumn("live", F.sum("delta").over(w))
    out = running.filter((F.col("day_no") >= lo) & (F.col("day_no") <= hi))
    return out.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no").cast("int")).alias("day"), F.col("live").cast("bigint"))


def daily_states(events: DataFrame, dialect: Dialect, first_day: date, last_day: date) -> DataFrame:
    """The live rows at the last millisecond of every UTC day in the range, with ``day``.

    Each version is repeated for the days from its capture to the day before its
    successor's, so no day's state is computed anew.
    """
    cols = list(dict.fromkeys(["id", "op", *dialect.order, *dialect.data_columns]))
    ev = events.filter(F.col("ts_ms_cdc").isNotNull()).select(*cols)
    hours = sequence.slices("ts_ms_cdc", sequence.HOUR_MS)
    versions = sequence.beside(ev, ["id"], dialect.order, hours, "ts_ms_cdc", "next_ts_ms_cdc").filter(F.col("op") != DELETE)
    day_of = lambda c: F.floor(F.col(c) / DAY_MS)
    first = F.greatest(day_of("ts_ms_cdc"), F.lit(_epoch_day(first_day)))
    last = F.least(F.coalesce(day_of("next_ts_ms_cdc") - 1, F.lit(_epoch_day(last_day))), F.lit(_epoch_day(last_day)))
    days = versions.filter(first <= last).withColumn("day_no", F.explode(F.sequence(first, last)))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no").cast("int"))
    return days.select(day.alias("day"), "id", *dialect.data_columns, "ts_ms_cdc")


def recreated_keys(events: DataFrame, dialect: Dialect) -> DataFrame:
    """Keys with a 'c' event after some 'd' event, and how many such 'c' events.

    The oldest delete of each key is a per-key aggregate (combined map-side);
    creates are then compared with it through an equi-join on the key.
    """
    ev = distinct_events(events).select("table_name", "id", "op", *[c for c in dialect.order if c != "id"])
    order = F.struct(*[F.col(c) for c in dialect.order])
    first_delete = (
        ev.filter(F.col("op") == DELETE).groupBy("table_name", "id").agg(F.min(order).alias("_first_d"))
    )
    creates = ev.filter(F.col("op") == "c").withColumn("_o", order)
    j = creates.join(first_delete, ["table_name", "id"]).filter(F.col("_o") > F.col("_first_d"))
    return j.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("recreations"))

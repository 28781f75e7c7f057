"""Continuous replication: landing rows read as a stream, one merge per micro-batch.

The replica is the only state.  It is stored in buckets of keys, with numbered
versions (``<target>/v=<n>-<stream>-<batch>``) that name the folder of each; a
micro-batch reads and rewrites only the buckets of its keys.  A replayed batch finds its version complete and
does nothing, while a stream with a new checkpoint goes on from the replica as
it stands; a failed batch leaves the previous version intact, and the
stream's checkpoint advances only after the version is written.  A batch with
no valid rows writes nothing.

Ordering across batches is *last arrival wins*: the merge ranks events by
arrival (an optional landing sequence, then the UTC minute in which the event
was landed) before the capture order, and keeps delete markers.  The result
therefore does not depend on how files are grouped into micro-batches, and a
late update that arrives after a delete revives the key, as a plain merge
would.  Consumers read live rows only.
"""

from __future__ import annotations

import time
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcflow.functions.dialects import Dialect
from cdcflow.operators import flatten, replica
from cdcflow.sources import buckets, sinks

ARRIVAL_ORDER = ("land_seq", "arrival_minute")


def arrival_order(dialect: Dialect) -> list[str]:
    """Landing sequence, landing minute, then the dialect's capture order."""
    return [*ARRIVAL_ORDER, *dialect.order]


def stream_events(landing_stream: DataFrame, dialect: Dialect) -> DataFrame:
    """Valid events of a landing stream, with ``land_seq`` 0 unless the source sets it."""
    seq = F.col("land_seq") if "land_seq" in landing_stream.columns else F.lit(0)
    ev = flatten.flatten(landing_stream.withColumn("land_seq", seq.cast("bigint")), dialect)
    return ev.filter(F.col("reason").isNull()).withColumnRenamed("key_id", "id")


def live_replica(spark: SparkSession, target: str, dialect: Dialect) -> DataFrame:
    """The replica's live rows (markers hidden); none before the first version."""
    state = buckets.read(spark, target)
    if state is None:
        empty = spark.createDataFrame([], "record_metadata string, record_content string")
        state = replica.newest_state(stream_events(empty, dialect), dialect, arrival_order(dialect))
    return replica.live_rows(state)


def merge_batch(
    spark: SparkSession,
    events: DataFrame,
    batch_id: int,
    stream: str,
    target: str,
    dialect: Dialect,
    order: Sequence[str],
    runs: str | None = None,
) -> bool:
    """Apply one micro-batch of valid events; returns False when nothing was written.

    Every attempt leaves a run record: a failed one with its error, a replay
    of an applied batch only if the first record was lost.
    """
    started, batch = time.time(), f"{stream}-{batch_id}"
    if sinks.has_batch(spark, target, batch):
        if runs and not sinks.is_complete(spark, run_path(runs, batch, "SUCCEEDED")):
            record_run(spark, runs, dialect, batch_id, batch, started, events.count())
        return False
    events = events.persist()  # parsed once, used by the row count and the merge
    try:
        rows_in = events.count()
        if rows_in == 0:
            return False
        state = buckets.read(spark, target, ["id"], touched_by=events)
        if state is None:
            new = replica.newest_state(events, dialect, order)
        else:
            new = replica.merge_guarded(state, events, dialect, order)
        buckets.write(new, target, batch, ["id"])
        if runs:
            record_run(spark, runs, dialect, batch_id, batch, started, rows_in)
        return True
    except Exception as error:
        if runs:
            record_run(spark, runs, dialect, batch_id, batch, started, None, error)
        raise
    finally:
        events.unpersist()


def run_path(runs: str, batch: str, state: str) -> str:
    return f"{runs.rstrip('/')}/run={batch}-{state.lower()}"


def record_run(
    spark: SparkSession,
    runs: str,
    dialect: Dialect,
    batch_id: int,
    batch: str,
    started: float,
    rows_in: int | None,
    error: Exception | None = None,
) -> None:
    """Write one audit row for a micro-batch (name, state, error, times, batch id, events read)."""
    state = "FAILED" if error else "SUCCEEDED"
    code, message = (type(error).__name__, str(error)[:2000]) if error else (None, None)
    df = spark.createDataFrame(
        [(f"{dialect.replica_label}_stream", state, code, message, started, time.time(), batch_id, rows_in)],
        "name string, state string, error_code string, error_message string, start double, end double, "
        "batch_id bigint, rows_in bigint",
    )
    times = F.timestamp_seconds("start").alias("scheduled_time"), F.timestamp_seconds("end").alias("completed_time")
    df = df.select("name", "state", "error_code", "error_message", *times, "batch_id", "rows_in")
    df.write.mode("overwrite").parquet(run_path(runs, batch, state))


def replicate_stream(
    landing_stream: DataFrame,
    dialect: Dialect,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    runs: str | None = None,
) -> StreamingQuery:
    """Start the replication stream for one dialect.

    ``trigger`` defaults to a one-minute processing-time trigger; pass
    ``{"availableNow": True}`` to process what is there and stop.
    """
    spark = landing_stream.sparkSession
    events = stream_events(landing_stream, dialect)
    order = arrival_order(dialect)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, sinks.stream_id(spark, checkpoint), target, dialect, order, runs)

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.queryName(f"replicate_{dialect.name}_{abs(hash(target)) % 10**8}").start()

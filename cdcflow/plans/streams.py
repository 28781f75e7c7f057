"""Streaming jobs run to completion over a table folder, and the batch end-to-end job.

Each job starts its streams from new checkpoints (so the first batch is the
existing data), processes what is available, stops, and returns what the
streams wrote.  In production the same functions run with a one-minute
processing-time trigger.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import DIALECTS, MYSQL_USERS, POSTGRES_PRODUCT, Dialect
from cdcflow.operators import ingest as ingest_ops
from cdcflow.operators import replica as replica_ops
from cdcflow.operators.flatten import valid_events
from cdcflow.operators.runs import run_records
from cdcflow.session import work_path
from cdcflow.sources import sinks, streams, tables
from cdcflow.streaming import ingest, replicate, topics, volume

ONCE = {"availableNow": True}
SUBSCRIBED = ["mysqldb.inventory.users", "mysqldb.inventory.sessions", "postgresdb.inventory.product"]
LANDED_COLUMNS = [
    "table_name",
    "topic",
    "partition",
    "offset",
    "create_time",
    "key_id",
    "record_metadata",
    "record_content",
]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_replica(spark: SparkSession, root: str, dialect: Dialect) -> DataFrame:
    base = work_path(spark, f"stream_{dialect.name}")
    target = f"{base}/replica"
    source = streams.landing_stream(spark, root, dialect.landing_table)
    _run(replicate.replicate_stream(source, dialect, target, f"{base}/checkpoint", ONCE, runs=f"{base}/runs"))
    return replicate.live_replica(spark, target, dialect).select(*replica_ops.replica_columns(dialect))


def stream_users_replica(spark: SparkSession, root: str) -> DataFrame:
    """Users replica kept current from the landing table read as a stream (last arrival wins)."""
    return stream_replica(spark, root, MYSQL_USERS)


def stream_product_replica(spark: SparkSession, root: str) -> DataFrame:
    """Product replica kept current from the landing table read as a stream."""
    return stream_replica(spark, root, POSTGRES_PRODUCT)


def _routes_and_landings(spark: SparkSession, root: str):
    routes = tables.read_table(spark, root, tables.TOPIC_ROUTES)
    landings = [tables.read_landing(spark, root, d) for d in DIALECTS]
    return routes, landings


def run_ingest(spark: SparkSession, root: str, base: str) -> str:
    out = f"{base}/landed"
    routes, landings = _routes_and_landings(spark, root)
    records = streams.topic_record_stream(spark, root)
    _run(ingest.ingest_stream(records, routes, landings, out, f"{base}/ingest_checkpoint", ONCE))
    return out


def ingest_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Topic records landed continuously; the rows the stream appended."""
    base = work_path(spark, "ingest")
    out = run_ingest(spark, root, base)
    return ingest.landed_so_far(spark, out).select(*LANDED_COLUMNS)


def stream_topics_to_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Landing and replication as chained streams; live rows of both replicas."""
    base = work_path(spark, "chained")
    out = run_ingest(spark, root, base)
    frames = []
    for d in DIALECTS:
        existing = streams.landing_stream(spark, root, d.landing_table)
        source = existing.unionByName(ingest.landed_stream(spark, out, d.landing_table), allowMissingColumns=True)
        target = f"{base}/replica_{d.name}"
        _run(replicate.replicate_stream(source, d, target, f"{base}/checkpoint_{d.name}", ONCE, f"{base}/runs_{d.name}"))
        live = replicate.live_replica(spark, target, d)
        frames.append(live.select(F.lit(d.name).alias("table"), "id", "cdc_operation", "ts_ms_cdc", "offset"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute landing volume and worst delay per table, from the landing tables as streams."""
    base = work_path(spark, "volume")
    sources = [(d.landing_table, streams.landing_stream(spark, root, d.landing_table)) for d in DIALECTS]
    _run(volume.volume_stream(sources, f"{base}/volume", f"{base}/checkpoint", ONCE))
    return volume.current_volume(spark, f"{base}/volume")


def end_to_end_replication(spark: SparkSession, root: str) -> DataFrame:
    """Land the retained records, then rebuild both replicas from the full landing history.

    New landing rows are appended under a landing folder, each replica is
    written, and one run record per replica is written beside them.
    """
    base = work_path(spark, "end_to_end")
    routes, landings = _routes_and_landings(spark, root)
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    new_rows = ingest_ops.land_new_records(records, routes, landings)
    landed = f"{base}/landed"
    sinks.write_table(new_rows, landed, partition_by=["table_name"])
    appended = spark.read.schema(new_rows.schema).parquet(landed)
    frames, runs = [], []
    for d, landing in zip(DIALECTS, landings):
        started = time.time()
        extra = appended.filter(F.col("table_name") == d.landing_table).select("record_metadata", "record_content")
        full = landing.select("record_metadata", "record_content").unionByName(extra)
        built = replica_ops.build_replica(valid_events(full, d), d)
        target = f"{base}/replica_{d.name}"
        sinks.write_table(built, target)
        runs.append((f"{d.replica_label}_backfill", "SUCCEEDED", started, time.time()))
        rep = spark.read.parquet(target)
        frames.append(rep.select(F.lit(d.name).alias("table"), "id", "cdc_operation", "ts_ms_cdc", "offset"))
    run_df = spark.createDataFrame(runs, "name string, state string, start double, end double").select(
        "name",
        "state",
        F.timestamp_seconds("start").alias("scheduled_time"),
        F.timestamp_seconds("end").alias("completed_time"),
    )
    sinks.write_table(run_df, f"{base}/runs")
    return reduce(lambda a, b: a.unionByName(b), frames)


def stream_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs recorded by the replication streams of both tables, newest first.

    Both replica streams run over the landing tables; every applied micro-batch
    leaves one run record (name, state, start and end, batch id, events read),
    and the records are ranked like the warehouse task history.
    """
    base = work_path(spark, "stream_runs")
    runs = []
    for d in DIALECTS:
        source = streams.landing_stream(spark, root, d.landing_table)
        target, folder = f"{base}/replica_{d.name}", f"{base}/runs_{d.name}"
        _run(replicate.replicate_stream(source, d, target, f"{base}/checkpoint_{d.name}", ONCE, runs=folder))
        runs.append(spark.read.parquet(folder))
    return run_records(reduce(lambda a, b: a.unionByName(b), runs))


def replicate_subscribed_topics(spark: SparkSession, root: str) -> DataFrame:
    """Current row of every key of three topics, followed as a stream from their earliest records."""
    base = work_path(spark, "topics")
    _run(topics.replicate_topics(streams.topic_record_stream(spark, root), SUBSCRIBED, f"{base}/rows", f"{base}/checkpoint", ONCE))
    return topics.topic_rows(spark, SUBSCRIBED, f"{base}/rows")

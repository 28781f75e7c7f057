"""Streams over a landing folder that receives files: batches, restarts, replays and idle runs."""

import os
import tempfile

from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import replica
from cdcflow.operators.flatten import flatten
from cdcflow.sources import sinks, streams, tables
from cdcflow.streaming import ingest, replicate, volume

ONCE = {"availableNow": True}


def _split_landing(spark, root, parts):
    """The users landing table cut by landing time into ``parts`` slices, oldest first."""
    land = tables.read_landing(spark, root, U)
    ct = F.get_json_object("record_metadata", "$.CreateTime").cast("bigint")
    bounds = land.select(F.percentile_approx(ct, [i / parts for i in range(1, parts)], 1000).alias("q")).first().q
    slices, lo = [], None
    for hi in list(bounds) + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ct > lo)
        if hi is not None:
            cond = cond & (ct <= hi)
        slices.append(land.filter(cond | (ct.isNull() & F.lit(lo is None))))
        lo = hi
    return slices


def _expected(spark, root):
    ev = flatten(tables.read_landing(spark, root, U), U).filter(F.col("reason").isNull()).withColumnRenamed("key_id", "id")
    ev = ev.withColumn("land_seq", F.lit(0).cast("bigint"))
    state = replica.newest_state(ev, U, replicate.arrival_order(U))
    return replica.live_rows(state).select(*replica.replica_columns(U))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replica_stream_batches_restart_replay_and_idle(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder = os.path.join(base, "land")
    table_dir = os.path.join(folder, f"{U.landing_table}.parquet")
    slices = _split_landing(spark, sf0001, 4)
    for i, s in enumerate(slices[:3]):
        s.coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, f"part={i}"))
    target, ck, runs = os.path.join(base, "replica"), os.path.join(base, "ck"), os.path.join(base, "runs")

    def run():
        src = streams.read_table_stream(spark, folder, U.landing_table, streams.LANDING_SCHEMA, max_files=1)
        q = replicate.replicate_stream(src, U, target, ck, ONCE, runs=runs)
        q.awaitTermination()
        assert q.exception() is None

    run()
    assert len(sinks.list_versions(spark, target)) == 3  # one version per file batch
    slices[3].coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, "part=3"))
    run()  # restart on the same checkpoint picks up only the new file
    versions = sinks.list_versions(spark, target)
    assert len(versions) == 4
    got = replicate.live_replica(spark, target, U).select(*replica.replica_columns(U))
    assert _same(got, _expected(spark, sf0001))
    run()  # nothing new: no version is written
    assert sinks.list_versions(spark, target) == versions
    records = spark.read.parquet(runs)
    assert records.count() == 4  # one run record per applied batch
    assert records.agg(F.sum("rows_in")).first()[0] > 0


def test_ingest_stream_restart_lands_each_record_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="ingest-test-")
    folder = os.path.join(base, "topics")
    recs = tables.read_table(spark, sf0001, tables.TOPIC_RECORDS)
    half = recs.filter(F.col("offset") % 2 == 0), recs.filter(F.col("offset") % 2 == 1)
    half[0].write.parquet(os.path.join(folder, "topic_records.parquet", "part=a"))
    routes = tables.read_table(spark, sf0001, tables.TOPIC_ROUTES)
    landings = [tables.read_landing(spark, sf0001, d) for d in (U,)]
    landings.append(tables.read_table(spark, sf0001, "cdc_postgres_inventory_product"))
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")

    def run():
        q = ingest.ingest_stream(streams.topic_record_stream(spark, folder), routes, landings, out, ck, ONCE)
        q.awaitTermination()
        assert q.exception() is None

    run()
    half[1].write.parquet(os.path.join(folder, "topic_records.parquet", "part=b"))
    run()
    from cdcflow.operators.ingest import land_new_records

    got = ingest.landed_so_far(spark, out).select("topic", "partition", "offset")
    want = land_new_records(recs, routes, landings).select("topic", "partition", "offset")
    assert got.count() == got.distinct().count()
    assert _same(got, want)


def test_volume_stream_counts_every_row(spark, sf0001):
    base = tempfile.mkdtemp(prefix="volume-test-")
    src = [(U.landing_table, streams.landing_stream(spark, sf0001, U.landing_table))]
    q = volume.volume_stream(src, os.path.join(base, "v"), os.path.join(base, "ck"), ONCE)
    q.awaitTermination()
    got = volume.current_volume(spark, os.path.join(base, "v")).agg(F.sum("records")).first()[0]
    want = flatten(tables.read_landing(spark, sf0001, U), U).filter(F.col("meta_ok")).count()
    assert got == want

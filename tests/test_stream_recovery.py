"""Streams that meet a new checkpoint, another default file system, a failure, or nothing to do."""

import pytest

from cdcflow.functions.dialects import DIALECTS
from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.plans import ingest as landing_jobs
from cdcflow.plans import streams as jobs
from cdcflow.sources import sinks, streams, tables
from cdcflow.streaming import replicate
from tests.landing_rows import landing

ONCE = {"availableNow": True}
FIRST = [(1, "c", 1000, 1), (2, "c", 1000, 2), (3, "c", 1000, 3)]
LATER = [(2, "d", 9_000_000, 4), (4, "c", 9_000_000, 5)]


def replicated(spark, folder, target, checkpoint, runs=None):
    query = replicate.replicate_stream(streams.landing_stream(spark, folder, U.landing_table), U, target, checkpoint, ONCE, runs)
    query.awaitTermination()
    assert query.exception() is None
    return sorted(row["id"] for row in replicate.live_replica(spark, target, U).collect())


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_new_checkpoint_goes_on_from_the_replica(spark, tmp_path, scheme):
    folder, table = f"{scheme}{tmp_path}", tables.table_path(f"{scheme}{tmp_path}", U.landing_table)
    landing(spark, FIRST).write.parquet(table)
    assert replicated(spark, folder, f"{folder}/replica", f"{folder}/one") == [1, 2, 3]
    landing(spark, LATER).write.mode("append").parquet(table)
    assert replicated(spark, folder, f"{folder}/replica", f"{folder}/two") == [1, 3, 4]
    assert sinks.list_versions(spark, f"{folder}/replica") == [1, 2]


def test_a_path_without_scheme_is_on_the_default_file_system(spark, tmp_path):
    table = tables.table_path(f"file://{tmp_path}", U.landing_table)
    landing(spark, FIRST).write.parquet(table)
    (tmp_path / "store").mkdir()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./kept", f"file://{tmp_path}/store")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        assert replicated(spark, f"file://{tmp_path}", "/kept/replica", f"file://{tmp_path}/ck") == [1, 2, 3]
        landing(spark, LATER).write.mode("append").parquet(table)
        assert replicated(spark, f"file://{tmp_path}", "/kept/replica", f"file://{tmp_path}/ck") == [1, 3, 4]
    finally:
        conf.set("fs.defaultFS", before)


def test_a_failed_batch_is_recorded_and_runs_again(spark, tmp_path):
    events = replicate.stream_events(landing(spark, FIRST), U)
    target, runs = f"{tmp_path}/replica", f"{tmp_path}/runs"
    with pytest.raises(Exception):
        replicate.merge_batch(spark, events, 0, "s", target, U, ["no_such_column"], runs)
    assert replicate.merge_batch(spark, events, 0, "s", target, U, replicate.arrival_order(U), runs)
    assert not replicate.merge_batch(spark, events, 0, "s", target, U, replicate.arrival_order(U), runs)
    found = spark.read.parquet(runs).orderBy("state").select("state", "rows_in", "batch_id").collect()
    assert [tuple(row) for row in found] == [("FAILED", None, 0), ("SUCCEEDED", 3, 0)]


def test_jobs_with_nothing_to_land_or_replicate(spark, tmp_path, sf0001):
    folder = str(tmp_path)
    for dialect in DIALECTS:
        landing(spark, []).write.parquet(tables.table_path(folder, dialect.landing_table))
    tables.read_table(spark, sf0001, tables.TOPIC_ROUTES).write.parquet(tables.table_path(folder, tables.TOPIC_ROUTES))
    tables.read_table(spark, sf0001, tables.TOPIC_RECORDS).limit(0).write.parquet(tables.table_path(folder, tables.TOPIC_RECORDS))
    for job in (landing_jobs.land_topic_records, jobs.end_to_end_replication, jobs.ingest_topic_stream, jobs.stream_users_replica, jobs.stream_product_replica, jobs.landing_volume_stream):
        assert job(spark, folder).count() == 0

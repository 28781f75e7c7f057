"""Updates of a bucketed table, and landing by spans of offsets, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import ingest as landing_rows
from cdcflow.operators import offsets
from cdcflow.sources import buckets, sinks
from cdcflow.streaming import ingest, replicate
from tests.landing_rows import landing

TOPIC = "mysqldb.inventory.users"


def files(spark, target):
    version = sinks.read_latest(spark, target)
    return {row["bucket"]: row["folder"] for row in version.collect()}


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    target, order = f"{tmp_path}/replica", replicate.arrival_order(U)
    first = [(k, "c", 1000, k) for k in range(200)]
    later = [(5, "u", 90_000, 300, {"name": "new"}), (7, "d", 90_000, 301), (900, "c", 90_000, 302)]
    assert replicate.merge_batch(spark, replicate.stream_events(landing(spark, first), U), 0, "s", target, U, order)
    before = files(spark, target)
    events = replicate.stream_events(landing(spark, later), U)
    assert replicate.merge_batch(spark, events, 1, "s", target, U, order)
    assert not replicate.merge_batch(spark, events, 1, "s", target, U, order)
    after = files(spark, target)
    touched = {row[0] for row in events.select(buckets.bucket(["id"], buckets.BUCKETS)).collect()}
    assert {k for k in after if after[k] != before.get(k)} == touched and len(touched) < len(before)
    names = {row["id"]: row["name"] for row in replicate.live_replica(spark, target, U).collect()}
    assert names == {k: "x" for k in [*range(200), 900] if k != 7} | {5: "new"}


def test_a_replica_row_names_its_source(spark, tmp_path):
    events = replicate.stream_events(landing(spark, [(1, "c", 5000, 1, {"file": "f", "pos": 7})]), U)
    replicate.merge_batch(spark, events, 0, "s", f"{tmp_path}/r", U, replicate.arrival_order(U))
    row = replicate.live_replica(spark, f"{tmp_path}/r", U).select("source.file", "source.pos", "source.ts_ms").first()
    assert tuple(row) == ("f", "7", "5000")


def records(spark, numbers, partition=0):
    rows = [(b'{"payload":{"id":1}}', b'{"payload":{"op":"c"}}', TOPIC, partition, n) for n in numbers]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.timestamp_seconds(F.lit(0)))


@pytest.mark.parametrize("numbers", [[], [5], [0, 1, 2, 4, 5, 9], [*range(4090, 4100), 8192, 8192]])
def test_spans_hold_exactly_the_offsets_seen(spark, numbers):
    done = offsets.spans(records(spark, numbers))
    held = sorted(k for row in done.collect() for k in range(row["first"], row["last"] + 1))
    assert held == sorted(set(numbers))
    left = offsets.outside(records(spark, range(8200)), done).select("offset").collect()
    assert sorted(row[0] for row in left) == [k for k in range(8200) if k not in numbers]
    assert offsets.outside(records(spark, numbers, partition=1), done).count() == len(numbers)


def test_batches_land_each_record_once_without_reading_earlier_ones(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    routes = spark.createDataFrame([(TOPIC, "t")], "topic string, table_name string")
    tables = [landing_rows.to_landing_rows(records(spark, [0, 1]), routes).select("record_metadata", "record_content")]
    land = lambda numbers, batch, stream="s": ingest.land_batch(spark, records(spark, numbers), batch, stream, routes, tables, out)
    landed = lambda: sorted(row["offset"] for row in ingest.landed_so_far(spark, out).collect())
    assert land(range(5), 0) and landed() == [2, 3, 4]
    monkeypatch.setattr(landing_rows, "landed_positions", None)  # from now on, no landed row is read
    assert not land(range(5), 0)
    assert land([3, 4, 6, 7], 1) and landed() == [2, 3, 4, 6, 7]
    assert not land(range(5), 0, "new checkpoint")
    # A batch that landed but could not add its offsets only adds them when it is repeated.
    write = offsets.spans
    monkeypatch.setattr(offsets, "spans", lambda batch: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        land([5, 8], 2)
    monkeypatch.setattr(offsets, "spans", write)
    assert not land([5, 8], 2) and landed() == [2, 3, 4, 5, 6, 7, 8]
    assert land([8, 9], 3) and landed() == [2, 3, 4, 5, 6, 7, 8, 9]

"""Compaction and expiry of a topic log on small built records (all values made up for the tests)."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cdcflow.operators import changelog

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
T0 = datetime(2026, 3, 29, 0, 0, tzinfo=timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame(
        [(k.encode() if k else None, v.encode() if v is not None else None, t, p, o, T0 + timedelta(minutes=o))
         for k, v, t, p, o in rows],
        SCHEMA,
    )


def test_compaction_keeps_last_record_and_drops_tombstoned_keys(spark):
    rows = [("a", "1", "t", 0, 0), ("a", "2", "t", 0, 1), ("b", "1", "t", 0, 2), ("b", None, "t", 0, 3),
            ("a", "3", "t", 0, 4), (None, "x", "t", 0, 5), ("a", "1", "u", 1, 0)]
    kept = sorted(tuple(r) for r in changelog.compact_log(_log(spark, rows)).collect())
    assert kept == [("t", 0, 4), ("u", 1, 0)]


def test_expiry_by_age_and_retained_bytes(spark):
    rows = [("k", "x" * 10, "t", 0, o) for o in range(10)] + [("k", None, "t", 0, 10)]
    log = _log(spark, rows)
    cutoff = F.lit(T0 + timedelta(minutes=3))
    kept = sorted(r.offset for r in changelog.expire_log(log, cutoff, 35).collect())
    # Bytes from each record to the newest: offset 10 holds 0, 9 holds 10, 8 holds 20, 7 holds 30, 6 holds 40.
    assert kept == [7, 8, 9, 10]

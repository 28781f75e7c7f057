"""Topic filters, routing and landing on small built topic records (all values made up for the tests)."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cdcflow.operators import ingest

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rec(topic, offset, key_id=1, value='{"payload":{"op":"c"}}', key=None):
    k = key if key is not None else (json.dumps({"payload": {"id": key_id}}) if key_id is not None else None)
    ts = datetime(2026, 3, 29, 1, 0, tzinfo=timezone.utc)
    return (k.encode() if k else None, value.encode() if value is not None else None, topic, 0, offset, ts)


def test_filter_captured_tables_patterns(spark):
    recs = _records(spark, [
        _rec("mysqldb.inventory.users", 0),
        _rec("mysqldb.inventory.sessions", 1),
        _rec("pg.inventory.audit", 2),
        _rec("nodots", 3),
        _rec("mysqldb.other.users", 4),
        _rec("mysqldb.inventory.users", 5, value=None),  # tombstones are kept
    ])
    kept = ingest.filter_captured_tables(recs, r"inventory\..*", r"inventory\.sess.*,.*\.audit")
    assert sorted(r.offset for r in kept.collect()) == [0, 5]


def test_route_topics_map_then_rule(spark):
    recs = _records(spark, [_rec("a.b.c", 0), _rec("a.b.c", 1), _rec("x.y", 2), _rec("unlisted.t", 3)])
    routes = spark.createDataFrame([("a.b.c", "landing_abc"), ("x.y", None)], "topic string, table_name string")
    got = {r.topic: (r.table_name, r.records) for r in ingest.route_topics(recs, routes).collect()}
    assert got == {"a.b.c": ("landing_abc", 2), "x.y": (None, 1), "unlisted.t": ("CDC_UNLISTED_T", 1)}


def test_landing_skips_tombstones_landed_records_and_unrouted_topics(spark):
    recs = _records(spark, [
        _rec("t.users", 0),
        _rec("t.users", 1, value=None),
        _rec("t.users", 2, key_id=None),
        _rec("t.users", 3, key="not json"),
        _rec("t.other", 4),
    ])
    routes = spark.createDataFrame([("t.users", "landing_users"), ("t.other", None)], "topic string, table_name string")
    already = spark.createDataFrame(
        [(json.dumps({"CreateTime": 1, "key": None, "offset": 0, "partition": 0, "topic": "t.users"}), "{}")],
        "record_metadata string, record_content string",
    )
    rows = ingest.land_new_records(recs, routes, [already]).orderBy("offset").collect()
    assert [r.offset for r in rows] == [2, 3]
    assert [r.key_id for r in rows] == [None, None]
    meta = [json.loads(r.record_metadata) for r in rows]
    assert meta[0]["key"] is None and meta[1]["key"] is None
    assert all(m["topic"] == "t.users" and m["partition"] == 0 for m in meta)
    assert rows[0].record_content == '{"payload":{"op":"c"}}'
    assert rows[0].create_time == datetime(2026, 3, 29, 1, 0)  # session time zone is UTC in tests

"""Freshness, origin and audit trail of replicas, over small built landing tables."""

import datetime
import json

import pytest
from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.functions.dialects import POSTGRES_PRODUCT as P
from cdcflow.plans import replicas
from cdcflow.sources import tables
from tests.landing_rows import landing


def product(offset, op, before, after, ts=5000):
    """A made-up product event."""
    meta = {"CreateTime": ts + 10, "key": {"payload": {"id": 1}}, "offset": offset, "partition": 1, "topic": P.topic}
    source = {"ts_ms": ts, "lsn": offset, "txId": 77, "db": "inventory", "name": "postgresdb", "extra": [1]}
    return json.dumps(meta), json.dumps({"payload": {"before": before, "after": after, "source": source, "op": op, "ts_ms": ts}})


@pytest.fixture
def folder(spark, tmp_path):
    users = [(1, "c", 1000, 1), (2, "c", 2000, 2), (2, "d", 9000, 3), (None, "c", 90_000, 4)]
    landing(spark, users).write.parquet(tables.table_path(str(tmp_path), U.landing_table))
    old = {"id": 1, "name": "Café", "description": None, "created_on": 1_000_000}
    new = {"id": 1, "name": "cafe", "created_on": "1970-01-01T00:00:01.000000", "weight": 12}
    rows = [product(1, "c", None, old), product(2, "u", old, new, 6000), product(2, "u", old, new, 6000), product(3, "u", None, new)]
    frame = spark.createDataFrame(rows + [("{", "}")], "record_metadata string, record_content string")
    frame.write.parquet(tables.table_path(str(tmp_path), P.landing_table))
    return str(tmp_path)


def test_guarded_replica_is_stored_with_markers_and_seen_without(spark, folder):
    assert sorted((row["id"], row["cdc_operation"]) for row in replicas.guarded_users_replica(spark, folder).collect()) == [(1, "c"), (2, "d")]
    assert [row["id"] for row in spark.table("users_live").collect()] == [1]

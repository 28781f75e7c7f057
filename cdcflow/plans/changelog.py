"""Change-log jobs: snapshots and diffs of source dumps, key changes, log upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS
from cdcflow.operators import changelog, chains
from cdcflow.operators.flatten import distinct_events, flatten
from cdcflow.plans.replicas import valid_events
from cdcflow.sources import tables

USERS_COLUMNS = ["name", "email", "password", "created_on", "phone"]
PRODUCT_COLUMNS = ["name", "description", "created_on"]
EXPIRE_CUTOFF_MS = 1774785600000  # 2026-03-29T12:00:00Z
EXPIRE_MAX_BYTES = 2_000_000
KEYED_LOG_PARTITIONS = 6


def _dumps(spark: SparkSession, root: str, name: str):
    d = tables.read_table(spark, root, name)
    return tables.earliest_dump(d), tables.latest_dump(d)


def derive_users_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Net users change events between the first and the last dump (before/after structs)."""
    old, new = _dumps(spark, root, tables.SOURCE_USERS)
    return changelog.derive_changes(old, new, ["id"], USERS_COLUMNS)


def derive_users_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net users changes between the two dumps, with e-mail and password images."""
    ch = derive_users_change_log(spark, root)
    return ch.select(
        "id",
        "op",
        F.col("before.email").alias("before_email"),
        F.col("after.email").alias("after_email"),
        F.col("before.password").alias("before_password"),
        F.col("after.password").alias("after_password"),
    )


def derive_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net product changes between the two dumps, with description images."""
    old, new = _dumps(spark, root, tables.SOURCE_PRODUCT)
    ch = changelog.derive_changes(old, new, ["id"], PRODUCT_COLUMNS)
    return ch.select(
        "id",
        "op",
        F.col("before.description").alias("before_description"),
        F.col("after.description").alias("after_description"),
    )


def snapshot_users_to_changes(spark: SparkSession, root: str) -> DataFrame:
    """The first users dump as snapshot-read events."""
    old, _ = _dumps(spark, root, tables.SOURCE_USERS)
    return changelog.snapshot_to_changes(old, ["id"], USERS_COLUMNS)


def snapshot_product_to_changes(spark: SparkSession, root: str) -> DataFrame:
    """The first product dump as snapshot-read events."""
    old, _ = _dumps(spark, root, tables.SOURCE_PRODUCT)
    return changelog.snapshot_to_changes(old, ["id"], PRODUCT_COLUMNS)


def split_key_updates(spark: SparkSession, root: str) -> DataFrame:
    """Users updates that change the primary key, rewritten as delete plus create."""
    return changelog.split_key_updates(distinct_events(valid_events(spark, root, MYSQL_USERS)))


def add_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Topic-shaped users records rebuilt from landing, each delete followed by a tombstone."""
    flat = flatten(tables.read_landing(spark, root, MYSQL_USERS), MYSQL_USERS)
    rows = distinct_events(flat.filter(F.col("meta_ok")))
    return changelog.add_tombstones(rows)


def compact_topic_log(spark: SparkSession, root: str) -> DataFrame:
    """The retained topic log after compaction (last record per key, tombstoned keys gone)."""
    return changelog.compact_log(tables.read_table(spark, root, tables.TOPIC_RECORDS))


def expire_topic_log(spark: SparkSession, root: str) -> DataFrame:
    """The retained topic log trimmed by age and by bytes per partition."""
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    return changelog.expire_log(records, F.timestamp_millis(F.lit(EXPIRE_CUTOFF_MS)), EXPIRE_MAX_BYTES)


def encode_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Derived users changes as key/value envelopes on the users topic."""
    ch = derive_users_change_log(spark, root)
    return changelog.encode_change_events(ch, MYSQL_USERS.topic, USERS_COLUMNS)


def write_keyed_log(spark: SparkSession, root: str) -> DataFrame:
    """Derived users changes published into six partitions, one per key, offsets in id order."""
    ch = derive_users_change_log(spark, root).select("id", "op")
    return changelog.keyed_log(ch, "id", ["id"], KEYED_LOG_PARTITIONS).select("id", "op", "partition", "offset")


def resolve_key_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each users key that changed its primary key, followed to its final key."""
    ev = distinct_events(valid_events(spark, root, MYSQL_USERS))
    return chains.resolve_key_chains(ev, MYSQL_USERS)

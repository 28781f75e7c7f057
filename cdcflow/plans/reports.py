"""Report jobs: counts, delays, data quality and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import DIALECTS, MYSQL_USERS, POSTGRES_PRODUCT, Dialect
from cdcflow.operators import audit, flatten, reconcile, runs
from cdcflow.operators.replica import build_replica
from cdcflow.plans.replicas import replica_frame, valid_events
from cdcflow.session import work_path
from cdcflow.sources import sinks, tables


def _stack(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column one side lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _flat(spark: SparkSession, root: str, dialect: Dialect, keep_raw: bool = False, **parts) -> DataFrame:
    return flatten.flatten(tables.read_landing(spark, root, dialect), dialect, keep_raw=keep_raw, **parts)


def _valid_both(spark: SparkSession, root: str, images: bool = False) -> list[DataFrame]:
    return [valid_events(spark, root, d, images=images) for d in DIALECTS]


def count_events_by_op(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows per table and content operation, duplicates and unusable rows included."""
    return _stack([audit.events_by_op(_flat(spark, root, d, metadata=False, images=False)) for d in DIALECTS])


def count_replica_by_op(spark: SparkSession, root: str) -> DataFrame:
    """Live replica rows per last operation, for both replicas."""
    return _stack([audit.replica_by_op(replica_frame(spark, root, d, images=False), d.name) for d in DIALECTS])


def count_events_by_source(spark: SparkSession, root: str) -> DataFrame:
    """One labelled total per landing table."""
    return _stack([audit.total_rows(tables.read_landing(spark, root, d), d.landing_table) for d in DIALECTS])


def operation_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Event counts by operation per landing table beside live-row counts per replica."""
    landing = [
        audit.events_by_op(_flat(spark, root, d, metadata=False, images=False)).select(
            "table_name", F.col("op").alias("cdc_operation"), "events"
        )
        for d in DIALECTS
    ]
    replicas = [
        audit.count_by(replica_frame(spark, root, d, images=False), ["cdc_operation"], "events").select(
            F.lit(d.replica_label).alias("table_name"), "cdc_operation", "events"
        )
        for d in DIALECTS
    ]
    return _stack(landing + replicas)


def replication_latency(spark: SparkSession, root: str) -> DataFrame:
    """Source-to-capture and capture-to-landing delays per table and operation."""
    return audit.latency_summary(_stack(_valid_both(spark, root)))


def approx_landing_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 capture-to-landing delay per landing table."""
    return audit.approx_lag_quantiles(_stack(_valid_both(spark, root)))


def approx_changed_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct changed keys per table and capture day."""
    return audit.approx_changed_keys(_stack(_valid_both(spark, root)))


def changes_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Captured changes per table, operation and minute of capture time."""
    return audit.changes_per_minute(_stack(_valid_both(spark, root)))


def top_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequently changed keys of each landing table."""
    return audit.top_changed_keys(_stack(_valid_both(spark, root)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landing records delivered more than once, and whether the copies are identical."""
    return _stack([audit.duplicate_deliveries(_flat(spark, root, d, keep_raw=True, content=False)) for d in DIALECTS])


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Events whose record key differs from the id inside the row image."""
    return audit.key_payload_mismatch(_stack(_valid_both(spark, root, images=True)))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Events that reached the warehouse after a newer event of the same key."""
    return _stack([audit.late_arrivals(valid_events(spark, root, d, images=False), d) for d in DIALECTS])


def clock_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Users events captured earlier than the event before them in binlog order."""
    return audit.clock_regressions(valid_events(spark, root, MYSQL_USERS, images=False))


def extract_record_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Broker metadata of every landing row whose metadata parses, as typed columns."""
    frames = [
        _flat(spark, root, d, content=False)
        .filter(F.col("meta_ok"))
        .select(
            "table_name",
            "key_id",
            "topic",
            "partition",
            "offset",
            F.timestamp_millis("create_time_ms").alias("create_time"),
        )
        for d in DIALECTS
    ]
    return _stack(frames)


def flatten_users_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid users landing rows as typed change events, duplicates kept."""
    return valid_events(spark, root, MYSQL_USERS).select(
        "id", "binlog_gtid", "binlog_file", "binlog_pos", "op", "ts_ms_sourcedb", "ts_ms_cdc", "offset", "after_id"
    )


def flatten_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid product landing rows as typed change events, duplicates kept."""
    return valid_events(spark, root, POSTGRES_PRODUCT).select(
        "id", "lsn", "op", "ts_ms_sourcedb", "ts_ms_cdc", "offset", "created_on"
    )


def split_by_operation(spark: SparkSession, root: str) -> DataFrame:
    """Flattened users events labelled as upserts (any op but 'd') or deletes."""
    ev = valid_events(spark, root, MYSQL_USERS, images=False)
    side = F.when(F.col("op") == "d", "delete").otherwise("upsert")
    return ev.select("offset", "id", "op", side.alias("side"))


def decode_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Source, capture and row-creation times of product events as timestamps."""
    ev = valid_events(spark, root, POSTGRES_PRODUCT)
    source_time = F.when(F.col("ts_ms_sourcedb") != 0, F.timestamp_millis("ts_ms_sourcedb"))
    return ev.select(
        "offset",
        source_time.alias("source_time"),
        F.timestamp_millis("ts_ms_cdc").alias("capture_time"),
        "created_on",
    )


def reject_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine landing rows that cannot be applied, with the reason; written, then read back."""
    bad = _stack([flatten.rejects(tables.read_landing(spark, root, d), d) for d in DIALECTS])
    target = work_path(spark, "quarantine")
    sinks.write_table(bad, target)
    return spark.read.parquet(target)


def reconcile_users(spark: SparkSession, root: str) -> DataFrame:
    """Latest users dump against the replica: missing, extra and different rows."""
    src = tables.latest_dump(tables.read_table(spark, root, tables.SOURCE_USERS))
    rep = replica_frame(spark, root, MYSQL_USERS)
    return reconcile.compare(src, rep, ["id"], ["name", "email", "password", "created_on", "phone"])


def reconcile_product(spark: SparkSession, root: str) -> DataFrame:
    """Latest product dump against the replica."""
    src = tables.latest_dump(tables.read_table(spark, root, tables.SOURCE_PRODUCT))
    rep = replica_frame(spark, root, POSTGRES_PRODUCT)
    return reconcile.compare(src, rep, ["id"], ["name", "description", "created_on"])


def row_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the latest dump of each table beside rows of its replica."""
    frames = []
    for d, dump in ((MYSQL_USERS, tables.SOURCE_USERS), (POSTGRES_PRODUCT, tables.SOURCE_PRODUCT)):
        src = audit.total_rows(tables.latest_dump(tables.read_table(spark, root, dump)), d.name, "table", "source_rows")
        rep = audit.total_rows(replica_frame(spark, root, d, images=False), d.name, "table", "replica_rows")
        frames.append(src.join(rep, "table"))
    out = _stack(frames)
    return out.withColumn("difference", F.col("source_rows") - F.col("replica_rows"))


def reconcile_users_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-read users events against the first dump."""
    ev = valid_events(spark, root, MYSQL_USERS).filter(F.col("op") == "r")
    snap = build_replica(flatten.distinct_events(ev), MYSQL_USERS)
    dump = tables.earliest_dump(tables.read_table(spark, root, tables.SOURCE_USERS))
    diff = reconcile.compare(dump, snap, ["id"], ["name", "email", "password", "created_on"])
    return diff.select("id", "status")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Replication runs, newest first, with state and error."""
    return runs.run_history(tables.read_table(spark, root, tables.TASK_HISTORY))


def task_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per task and day: how many ran, failed, were skipped, and the commonest error."""
    return runs.failure_summary(tables.read_table(spark, root, tables.TASK_HISTORY))


def decode_embedded_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Row fields and types declared by the embedded event schemas, per topic, with counts."""
    return _stack([audit.embedded_schema_fields(tables.read_landing(spark, root, d), d.landing_table) for d in DIALECTS])

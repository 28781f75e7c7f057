"""Replica jobs: backfills, guarded replicas, views and merge previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS, POSTGRES_PRODUCT, Dialect
from cdcflow.operators import audit, flatten, replica, schemas, views
from cdcflow.session import work_path
from cdcflow.sources import sinks, tables

CLASSIFY_CUTOFF_MS = 1773964800000  # 2026-03-20T00:00:00Z: events landed from here on form the batch


def valid_events(spark: SparkSession, root: str, dialect: Dialect, images: bool = True) -> DataFrame:
    """Valid landing events; ``images=False`` when the job needs no row images."""
    return flatten.valid_events(tables.read_landing(spark, root, dialect), dialect, images=images)


def backfill_replica(spark: SparkSession, root: str, dialect: Dialect, target: str | None = None) -> DataFrame:
    """Build the replica from the whole landing history and write it.

    Invalid landing rows are set aside by the validity filter; the written
    replica keeps lineage and the apply time.  Returns the written table.
    """
    built = replica.build_replica(valid_events(spark, root, dialect), dialect)
    target = target or work_path(spark, f"replica_{dialect.name}")
    sinks.write_table(built, target)
    written = spark.read.parquet(target)
    # The source-shaped view of the new replica, under the source table's name.
    views.replica_view(written, dialect).createOrReplaceTempView(dialect.name)
    return written


def backfill_users_replica(spark: SparkSession, root: str) -> DataFrame:
    """Users replica from the whole landing history: newest event per key, deletes removed."""
    return backfill_replica(spark, root, MYSQL_USERS).select(*replica.replica_columns(MYSQL_USERS))


def backfill_product_replica(spark: SparkSession, root: str) -> DataFrame:
    """Product replica from the whole landing history."""
    return backfill_replica(spark, root, POSTGRES_PRODUCT).select(*replica.replica_columns(POSTGRES_PRODUCT))


def replica_frame(
    spark: SparkSession, root: str, dialect: Dialect, keep_markers: bool = False, images: bool = True
) -> DataFrame:
    """The replica as a lazy DataFrame (not written), for jobs that build on it.

    ``images=False`` leaves the data columns null, for jobs that only count rows.
    """
    return replica.build_replica(valid_events(spark, root, dialect, images), dialect, keep_markers=keep_markers)


def guarded_replica(spark: SparkSession, root: str, dialect: Dialect) -> DataFrame:
    """Write the newest event of every key, delete markers and offsets included, and read it back.

    The view ``<table>_live`` shows the written replica without its markers.
    """
    built = replica_frame(spark, root, dialect, keep_markers=True)
    target = work_path(spark, f"guarded_{dialect.name}")
    sinks.write_table(built, target)
    written = spark.read.schema(built.schema).parquet(target)
    views.replica_view(replica.live_rows(written), dialect).createOrReplaceTempView(f"{dialect.name}_live")
    return written.select(*replica.replica_columns(dialect))


def guarded_users_replica(spark: SparkSession, root: str) -> DataFrame:
    """Users replica independent of batching: one row per key, 'd' rows are markers."""
    return guarded_replica(spark, root, MYSQL_USERS)


def guarded_product_replica(spark: SparkSession, root: str) -> DataFrame:
    """Product replica independent of batching, with delete markers."""
    return guarded_replica(spark, root, POSTGRES_PRODUCT)


def latest_events(spark: SparkSession, root: str, dialect: Dialect) -> DataFrame:
    ev = valid_events(spark, root, dialect, images=False)
    cols = ["id", "op", *dialect.position_names, "offset", "partition", "ts_ms_cdc"]
    newest = replica.newest_per_key(ev.select(*cols), dialect.order)
    return newest


def latest_users_events(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid event of every users key, deletes included."""
    return latest_events(spark, root, MYSQL_USERS).select(
        "id", "op", "ts_ms_cdc", "binlog_file", "binlog_pos", "offset", "partition"
    )


def latest_product_events(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid event of every product key, deletes included."""
    return latest_events(spark, root, POSTGRES_PRODUCT).select("id", "op", "ts_ms_cdc", "lsn", "offset", "partition")


def users_view(spark: SparkSession, root: str) -> DataFrame:
    """The users replica shown as the source table (lineage hidden)."""
    return views.replica_view(replica_frame(spark, root, MYSQL_USERS), MYSQL_USERS)


def product_view(spark: SparkSession, root: str) -> DataFrame:
    """The product replica shown as the source table."""
    return views.replica_view(replica_frame(spark, root, POSTGRES_PRODUCT), POSTGRES_PRODUCT)


def evolving_users_view(spark: SparkSession, root: str) -> DataFrame:
    """Users rows written before and after a column was added, read as one table.

    Fields the users dialect does not know are typed by their embedded schemas.
    """
    landing = tables.read_landing(spark, root, MYSQL_USERS)

    def declared():
        return schemas.declared_fields(audit.embedded_schema_fields(landing, MYSQL_USERS.landing_table))

    return views.evolving_view(replica_frame(spark, root, MYSQL_USERS), MYSQL_USERS, declared)


def sorted_product_view(spark: SparkSession, root: str) -> DataFrame:
    """Product view in ascending key order with each row's 1-based position."""
    return views.with_position(product_view(spark, root), "id", "row_no")


def classify_changes(spark: SparkSession, root: str, dialect: Dialect, cutoff_ms: int = CLASSIFY_CUTOFF_MS) -> DataFrame:
    """What merging events landed from ``cutoff_ms`` into the replica built from earlier ones would do."""
    return replica.merge_preview(valid_events(spark, root, dialect, images=False), dialect, cutoff_ms)


def classify_users_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the late-March users events into the earlier replica would do."""
    return classify_changes(spark, root, MYSQL_USERS).select("id", "op", "action")


def classify_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the late-March product events into the earlier product replica would do."""
    return classify_changes(spark, root, POSTGRES_PRODUCT).select("id", "op", "action")


def discarded_users_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Batch deletes of keys that have no row in the earlier replica (the merge drops them)."""
    labelled = classify_changes(spark, root, MYSQL_USERS)
    return labelled.filter(F.col("action") == "discard").select("id", "ts_ms_cdc", "offset")

"""Ingest jobs: captured-table filters, topic routing, landing and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import DIALECTS
from cdcflow.operators import ingest
from cdcflow.session import work_path
from cdcflow.sources import sinks, tables

CAPTURE_INCLUDE = r"inventory\..*"  # tables captured: everything in the inventory database
CAPTURE_EXCLUDE = r"inventory\.sess.*,.*\.audit"  # except session and audit tables


def _landings(spark: SparkSession, root: str) -> list[DataFrame]:
    return [tables.read_landing(spark, root, d) for d in DIALECTS]


def filter_captured_tables(spark: SparkSession, root: str) -> DataFrame:
    """Retained records of the captured tables chosen by include and exclude patterns."""
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    kept = ingest.filter_captured_tables(records, CAPTURE_INCLUDE, CAPTURE_EXCLUDE)
    return kept.select("topic", "partition", "offset")


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    """Every retained topic with its landing table and record count."""
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    routes = tables.read_table(spark, root, tables.TOPIC_ROUTES)
    return ingest.route_topics(records, routes)


def land_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Retained records landed into their tables, without tombstones or records already landed.

    The new rows are appended under one folder per landing table, and the read
    positions (newest offset per topic partition) are committed beside them.
    Returns the appended rows.
    """
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    routes = tables.read_table(spark, root, tables.TOPIC_ROUTES)
    new = ingest.land_new_records(records, routes, _landings(spark, root))
    base = work_path(spark, "landed")
    sinks.write_table(new, f"{base}/rows", partition_by=["table_name"])
    landed = spark.read.schema(new.schema).parquet(f"{base}/rows")
    positions = records.groupBy("topic", "partition").agg(F.max("offset").alias("committed_offset"))
    sinks.write_table(positions, f"{base}/positions")
    return landed.select(*new.columns)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far the landing tables lag behind the retained log, per topic partition."""
    records = tables.read_table(spark, root, tables.TOPIC_RECORDS)
    routes = tables.read_table(spark, root, tables.TOPIC_ROUTES)
    return ingest.consumer_lag(records, routes, _landings(spark, root))

"""Replication run history: the list of runs and a daily failure summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.times import utc_date_of
from cdcflow.operators.sequence import with_position

STATES = ("SUCCEEDED", "FAILED", "SKIPPED", "CANCELLED")


def run_history(history: DataFrame) -> DataFrame:
    """Every run (repeats kept), ranked newest first by scheduled time, then name."""
    cols = ["name", "state", "error_code", "error_message", "scheduled_time", "next_scheduled_time"]
    # Ties beyond time and name are broken by the remaining columns, so only
    # identical rows share a sort key.
    order = ["scheduled_time desc", "name", "state", "error_code", "error_message", "next_scheduled_time"]
    ranked = with_position(history.select(*cols), order, "rank")
    return ranked.select(*cols, "rank")


def failure_summary(history: DataFrame) -> DataFrame:
    """Per task and UTC day of the schedule: runs by state, commonest failure code, longest run."""
    runs = history.distinct().withColumn("day", utc_date_of(F.col("scheduled_time")))
    duration = (F.unix_micros("completed_time") - F.unix_micros("query_start_time")) / 1e6
    per_state = [F.sum(F.when(F.col("state") == s, 1).otherwise(0)).cast("bigint").alias(s.lower()) for s in STATES]
    summary = runs.groupBy("name", "day").agg(
        F.count(F.lit(1)).alias("runs"), *per_state, F.max(duration).alias("max_duration_s")
    )
    failed = runs.filter((F.col("state") == "FAILED") & F.col("error_code").isNotNull())
    codes = failed.groupBy("name", "day", "error_code").agg(F.count(F.lit(1)).alias("_n"))
    top = codes.groupBy("name", "day").agg(F.min(F.struct((-F.col("_n")).alias("_neg"), "error_code")).alias("_t"))
    top = top.select("name", "day", F.col("_t.error_code").alias("top_error_code"))
    out = summary.join(top, ["name", "day"], "left")
    return out.select(
        "name", "day", "runs", "succeeded", "failed", "skipped", "cancelled", "top_error_code", "max_duration_s"
    )


def run_records(records: DataFrame) -> DataFrame:
    """Run records written by the replication streams, ranked newest first by start time."""
    cols = ["name", "state", "error_code", "error_message", "scheduled_time", "completed_time", "batch_id", "rows_in"]
    ranked = with_position(records.select(*cols), ["scheduled_time desc", "name", "batch_id"], "rank")
    return ranked.select(*cols, "rank")

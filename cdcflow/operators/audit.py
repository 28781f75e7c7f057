"""Counts, delays and data-quality reports over landing tables and replicas.

All of these are aggregations that combine map-side before the shuffle; a hot
key or a hot group costs one partial row per task.  Order-dependent reports
(late arrivals, clock regressions) use the sliced windows of ``sequence``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions import times
from cdcflow.functions.dialects import Dialect
from cdcflow.functions.envelope import METADATA_SCHEMA, SCHEMA_SCHEMA, parse_document
from cdcflow.operators import sequence
from cdcflow.operators.quantiles import exact_rank_value
from cdcflow.operators.flatten import distinct_events

BINLOG_SLICE = 1 << 26


def count_by(df: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def events_by_op(flat: DataFrame) -> DataFrame:
    """Landing rows per table and content op (null when the content is unusable)."""
    return count_by(flat, ["table_name", "op"], "events")


def replica_by_op(replica: DataFrame, label: str) -> DataFrame:
    return count_by(replica.withColumn("replica", F.lit(label)), ["replica", "cdc_operation"], "rows")


def total_rows(df: DataFrame, label: str, column: str = "table_name", name: str = "events") -> DataFrame:
    """One labelled row count; a global aggregate always yields one row, so an empty table gives 0."""
    return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(label).alias(column), name)


def exact_avg(column: str):
    """Mean of an integer column: an exact integer sum divided once in double precision."""
    c = F.col(column)
    return F.sum(c).cast("double") / F.count(c).cast("double")


def lag_columns(events: DataFrame) -> DataFrame:
    """Source-to-capture and capture-to-landing delays in ms.

    Source lag is unknown for snapshot reads (their source time is 0) and where
    a time is missing; landing lag needs only the capture time.
    """
    source_lag = F.when(
        (F.col("op") != "r") & F.col("ts_ms_cdc").isNotNull() & F.col("ts_ms_sourcedb").isNotNull(),
        F.col("ts_ms_cdc") - F.col("ts_ms_sourcedb"),
    )
    landing_lag = F.when(
        F.col("ts_ms_cdc").isNotNull() & F.col("create_time_ms").isNotNull(),
        F.col("create_time_ms") - F.col("ts_ms_cdc"),
    )
    return events.withColumn("source_lag", source_lag).withColumn("landing_lag", landing_lag)


def latency_summary(events: DataFrame) -> DataFrame:
    """Per table and op: count, then min/avg/max and exact lower median of both delays."""
    lags = lag_columns(distinct_events(events)).select("table_name", "op", "source_lag", "landing_lag")
    basic = lags.groupBy("table_name", "op").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("source_lag").alias("source_lag_min"),
        exact_avg("source_lag").alias("source_lag_avg"),
        F.max("source_lag").alias("source_lag_max"),
        F.min("landing_lag").alias("landing_lag_min"),
        exact_avg("landing_lag").alias("landing_lag_avg"),
        F.max("landing_lag").alias("landing_lag_max"),
    )
    long = lags.select(
        "table_name",
        "op",
        F.explode(
            F.array(
                F.struct(F.lit("source_lag").alias("metric"), F.col("source_lag").alias("v")),
                F.struct(F.lit("landing_lag").alias("metric"), F.col("landing_lag").alias("v")),
            )
        ).alias("_m"),
    ).select("table_name", "op", "_m.metric", "_m.v")
    medians = exact_rank_value(long, ["table_name", "op", "metric"], "v", rank="lower_median")
    pivot = medians.groupBy("table_name", "op").agg(
        F.max(F.when(F.col("metric") == "source_lag", F.col("value"))).alias("source_lag_median"),
        F.max(F.when(F.col("metric") == "landing_lag", F.col("value"))).alias("landing_lag_median"),
    )
    out = basic.join(pivot, ["table_name", "op"], "left")
    return out.select(
        "table_name",
        "op",
        "events",
        "source_lag_min",
        "source_lag_avg",
        "source_lag_max",
        "source_lag_median",
        "landing_lag_min",
        "landing_lag_avg",
        "landing_lag_max",
        "landing_lag_median",
    )


def approx_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of landing delay per table (bounded-memory sketch)."""
    lags = lag_columns(distinct_events(events)).filter(F.col("landing_lag").isNotNull())
    q = F.percentile_approx("landing_lag", [0.5, 0.9, 0.99], accuracy)
    out = lags.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "table_name",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_changed_keys(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct changed keys per table and UTC day of capture time (HyperLogLog++)."""
    ev = distinct_events(events).filter((F.col("op") != "r") & F.col("ts_ms_cdc").isNotNull())
    day = times.utc_date(F.col("ts_ms_cdc"))
    return ev.groupBy("table_name", day.alias("day")).agg(F.approx_count_distinct("id", rsd).alias("keys"))


def changes_per_minute(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).filter(F.col("ts_ms_cdc").isNotNull())
    minute = F.date_trunc("minute", F.timestamp_millis("ts_ms_cdc"))
    return count_by(ev.withColumn("minute", minute), ["table_name", "minute", "op"], "events")


def top_changed_keys(events: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with most (distinct, valid) events per table; ties to the smaller id.

    ``row_number() <= k`` lets Spark keep only the top k per table inside each
    task before the shuffle, so a table's group never reaches one task whole.
    """
    counts = count_by(distinct_events(events), ["table_name", "id"], "events")
    w = Window.partitionBy("table_name").orderBy(F.desc("events"), F.asc("id"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("table_name", "id", "events", F.col("rank").cast("int"))


def duplicate_deliveries(flat: DataFrame) -> DataFrame:
    """Landing records (table, topic, partition, offset) delivered more than once.

    ``identical`` compares the rows through two independent hashes of both JSON
    columns, so no document is shuffled.
    """
    rows = flat.filter(F.col("meta_ok")).withColumn("_h2", F.hash("record_metadata", "record_content"))
    g = rows.groupBy("table_name", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        ((F.min("row_hash") == F.max("row_hash")) & (F.min("_h2") == F.max("_h2"))).alias("identical"),
    )
    return g.filter(F.col("copies") > 1)


def key_payload_mismatch(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    image_id = F.when(F.col("after_json").isNull(), F.col("before_id")).otherwise(F.col("after_id"))
    ev = ev.withColumn("image_id", image_id)
    bad = F.col("image_id").isNull() | (F.col("image_id") != F.col("id"))
    return ev.filter(bad).select("table_name", "offset", "partition", F.col("id").alias("key_id"), "image_id")


def late_arrivals(events: DataFrame, dialect: Dialect) -> DataFrame:
    """Events landed after a strictly newer event of the same key (newest-event rule).

    An event is late when the smallest landing time among the strictly newer
    events of its key is smaller than its own.
    """
    cols = ["table_name", "id", *dialect.order, "create_time_ms", "ts_ms_cdc"]
    ev = distinct_events(events).select(*dict.fromkeys(cols))
    hours = sequence.slices("ts_ms_cdc", sequence.HOUR_MS)
    scanned = sequence.over_newer(ev, ["id"], dialect.order, hours, "create_time_ms", "_newer_min")
    late = scanned.filter(F.col("_newer_min") < F.col("create_time_ms"))
    # A global aggregate yields one row even when nothing is late.
    return late.agg(
        F.count(F.lit(1)).alias("late_events"),
        F.countDistinct("id").alias("late_keys"),
        F.max(F.col("create_time_ms") - F.col("ts_ms_cdc")).alias("max_delay_ms"),
    ).select(F.lit(dialect.landing_table).alias("table_name"), "late_events", "late_keys", "max_delay_ms")


def clock_regressions(events: DataFrame) -> DataFrame:
    """Users events whose capture time is below that of the previous event in binlog order.

    Binlog order is global (not per key).  It is cut into stretches of
    ``BINLOG_SLICE`` bytes of each file, and one row per stretch links them.
    """
    ev = distinct_events(events).filter((F.col("op") != "r") & F.col("ts_ms_cdc").isNotNull())
    ev = ev.select("partition", "offset", "binlog_file", "binlog_pos", "ts_ms_cdc")
    order = ["binlog_file", "binlog_pos", "partition", "offset"]
    stretch = F.struct("binlog_file", sequence.slices("binlog_pos", BINLOG_SLICE).alias("part"))
    scanned = sequence.beside(ev, [], order, stretch, "ts_ms_cdc", "prev_ts_ms_cdc", before=True)
    out = scanned.filter(F.col("ts_ms_cdc") < F.col("prev_ts_ms_cdc"))
    return out.select("partition", "offset", "binlog_file", "binlog_pos", "ts_ms_cdc", "prev_ts_ms_cdc")


def embedded_schema_fields(landing: DataFrame, table_name: str) -> DataFrame:
    """Row-image fields declared by the schemas embedded in landed envelopes.

    Only the ``schema`` subtree is parsed here.  Per topic, field, type,
    optional flag and logical type, the number of rows declaring it; the
    distinct declarations are few, and the count combines map-side.
    """
    parsed = landing.select(
        F.inline(
            F.array(
                F.struct(
                    parse_document(F.col("record_metadata"), METADATA_SCHEMA).alias("_m"),
                    parse_document(F.col("record_content"), SCHEMA_SCHEMA).alias("_s"),
                )
            )
        )
    )
    after = F.filter(F.col("_s.doc.schema.fields"), lambda f: f["field"] == "after")
    images = parsed.select(F.col("_m.doc.topic").alias("topic"), F.flatten(F.transform(after, lambda f: f["fields"])).alias("_fields"))
    # Most events of a topic declare the same fields, so whole lists are counted before they are taken apart.
    fields = count_by(images, ["topic", "_fields"], "_rows").select("topic", "_rows", F.explode("_fields").alias("_f"))
    return fields.groupBy(
        "topic",
        F.col("_f.field").alias("field"),
        F.col("_f.type").alias("type"),
        F.col("_f.optional").alias("optional"),
        F.col("_f.name").alias("logical"),
    ).agg(F.sum("_rows").alias("records"))

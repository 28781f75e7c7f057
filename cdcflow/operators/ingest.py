"""From topic records to landing rows: filtering, routing, landing and lag.

Topic records have the shape of Spark's Kafka source (``key, value, topic,
partition, offset, timestamp``).  Landing turns each into the two JSON text
columns the sink writes: metadata (receive time, topic, partition, offset and
the record key) and the unchanged value.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.envelope import KEY_SCHEMA, METADATA_SCHEMA, as_int, as_long, parse_document

ROUTE_PREFIX = "CDC_"  # naming rule for topics without an explicit route


def qualified_name(topic: Column) -> Column:
    """The topic without its first dot-separated part; null when it has no dot."""
    return F.when(F.instr(topic, ".") > 0, F.expr("substring(topic, instr(topic, '.') + 1)"))


def _any_full_match(text: Column, patterns: str) -> Column:
    parts = [p for p in patterns.split(",") if p != ""]
    if not parts:
        return F.lit(False)
    cond = F.lit(False)
    for p in parts:
        cond = cond | text.rlike(f"^(?:{p})$")
    return cond


def filter_captured_tables(records: DataFrame, include: str, exclude: str) -> DataFrame:
    """Records whose qualified table name fully matches an include pattern and no exclude pattern.

    Patterns are comma-separated, case-sensitive regular expressions.
    """
    q = qualified_name(F.col("topic"))
    keep = q.isNotNull() & _any_full_match(q, include) & ~_any_full_match(q, exclude)
    return records.filter(keep)


def naming_rule(topic: Column) -> Column:
    """Fallback landing table name: prefix, upper case, dots to underscores."""
    return F.concat(F.lit(ROUTE_PREFIX), F.upper(F.translate(topic, ".", "_")))


def route_topics(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Each topic with its landing table (explicit map first, naming rule otherwise) and record count.

    Counting happens before the join, so the join sees one row per topic.
    """
    counts = records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    mapped = routes.select("topic", F.col("table_name").alias("_mapped"), F.lit(True).alias("_listed"))
    j = counts.join(mapped, "topic", "left")
    table = F.when(F.col("_listed"), F.col("_mapped")).otherwise(naming_rule(F.col("topic")))
    return j.select("topic", table.alias("table_name"), "records")


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(text))  # ["..."]
    return arr.substr(F.lit(2), F.length(arr) - 2)


def record_metadata_json(create_ms: Column, topic: Column, partition: Column, offset: Column, key_json: Column) -> Column:
    """Landing metadata text, in the sink's layout:
    ``{"CreateTime":..,"key":..,"offset":..,"partition":..,"topic":..}``.

    ``key_json`` is the record key's JSON text, embedded unchanged, or null
    (written as JSON null).
    """
    return F.concat(
        F.lit('{"CreateTime":'),
        create_ms.cast("string"),
        F.lit(',"key":'),
        F.coalesce(key_json, F.lit("null")),
        F.lit(',"offset":'),
        offset.cast("string"),
        F.lit(',"partition":'),
        partition.cast("string"),
        F.lit(',"topic":'),
        json_string(topic),
        F.lit("}"),
    )


def to_landing_rows(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed, non-tombstone records in landing shape, with typed metadata columns."""
    listed = routes.filter(F.col("table_name").isNotNull()).select("topic", "table_name")
    live = records.filter(F.col("value").isNotNull())
    routed = live.join(listed, "topic")
    key_text = F.col("key").cast("string")
    parsed_key = parse_document(key_text, KEY_SCHEMA)
    create_ms = F.unix_millis(F.col("timestamp"))
    return routed.select(
        "table_name",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("create_time"),
        as_long(parsed_key["doc"]["payload"]["id"]).alias("key_id"),
        record_metadata_json(
            create_ms, F.col("topic"), F.col("partition"), F.col("offset"), F.when(parsed_key["json"], key_text)
        ).alias("record_metadata"),
        F.col("value").cast("string").alias("record_content"),
    )


def landed_positions(landings: Sequence[DataFrame]) -> DataFrame:
    """``(topic, partition, offset)`` of every landing row whose metadata parses."""
    frames = []
    for landing in landings:
        m = parse_document(F.col("record_metadata"), METADATA_SCHEMA)["doc"]
        frames.append(
            landing.select(m.alias("_m")).select(
                F.col("_m.topic").alias("topic"),
                as_int(F.col("_m.partition")).alias("partition"),
                as_long(F.col("_m.offset")).alias("offset"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("offset").isNotNull())


def land_new_records(records: DataFrame, routes: DataFrame, landings: Sequence[DataFrame]) -> DataFrame:
    """Landing rows for retained records not yet in any landing table.

    Landed positions are first narrowed to offsets at or above the smallest
    retained offset of their topic partition (a table with one row per topic
    partition), then anti-joined on
    ``(topic, partition, offset)``.
    """
    rows = to_landing_rows(records, routes)
    floor = records.groupBy("topic", "partition").agg(F.min("offset").alias("_min_offset"))
    landed = landed_positions(landings).join(floor, ["topic", "partition"])
    landed = landed.filter(F.col("offset") >= F.col("_min_offset")).select("topic", "partition", "offset").distinct()
    return rows.join(landed, ["topic", "partition", "offset"], "left_anti").select(*rows.columns)


def consumer_lag(records: DataFrame, routes: DataFrame, landings: Sequence[DataFrame]) -> DataFrame:
    """Per landed topic partition: newest retained offset, newest landed offset, records pending."""
    listed = routes.filter(F.col("table_name").isNotNull()).select("topic")
    recs = records.join(listed, "topic", "left_semi")
    latest = recs.groupBy("topic", "partition").agg(F.max("offset").alias("latest_offset"))
    landed = landed_positions(landings).groupBy("topic", "partition").agg(F.max("offset").alias("landed_offset"))
    marks = latest.join(landed, ["topic", "partition"], "left")
    pending = (
        recs.join(marks.select("topic", "partition", "landed_offset"), ["topic", "partition"])
        .filter(F.col("landed_offset").isNull() | (F.col("offset") > F.col("landed_offset")))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    out = marks.join(pending, ["topic", "partition"], "left").fillna(0, ["pending"])
    return out.select("topic", "partition", "latest_offset", "landed_offset", "pending")

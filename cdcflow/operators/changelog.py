"""Change logs derived from tables, and upkeep of a keyed topic log.

* ``snapshot_to_changes`` - every row of a table as a snapshot-read ('r') event.
* ``derive_changes``      - net 'c'/'u'/'d' events between two snapshots of a table
  (one full outer join on the key; applying them to the old snapshot gives the new).
* ``split_key_updates``   - an update that changes the primary key becomes a
  delete of the old key followed by a create of the new one.
* ``add_tombstones``      - every delete is followed by a null-valued record of its key.
* ``compact_log``         - the last record per key survives; keys ending in a
  tombstone vanish.
* ``expire_log``          - trim a log by age and by retained bytes per partition.
* ``encode_change_events`` - key and value JSON envelopes with an embedded schema.
* ``keyed_log``           - assign each key one partition and number its events.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions import times
from cdcflow.operators import sequence

LOG_SLICE = 100_000


def snapshot_to_changes(table: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One 'r' event per row with the row as its after image; there is no before image."""
    return table.select(*keys, F.lit("r").alias("op"), *[F.col(c).alias(f"after_{c}") for c in columns])


def derive_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Net change events from ``old`` to ``new``, with ``before``/``after`` row structs.

    Rows compare null-safely on ``columns``; unchanged keys give no event.
    """
    keys, columns = list(keys), list(columns)
    o = old.select(*keys, F.struct(*keys, *columns).alias("before"))
    n = new.select(*keys, F.struct(*keys, *columns).alias("after"))
    j = o.join(n, keys, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col("before")[c].eqNullSafe(F.col("after")[c])
    op = F.when(F.col("before").isNull(), "c").when(F.col("after").isNull(), "d").when(~same, "u")
    return j.withColumn("op", op).filter(F.col("op").isNotNull()).select(*keys, "op", "before", "after")


def apply_net_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Apply derived changes to ``old``: remove changed keys, add the after images."""
    keys = list(keys)
    kept = old.join(changes.select(*keys), keys, "left_anti").select(*keys, *columns)
    added = changes.filter(F.col("op") != "d").select(*[F.col("after")[c].alias(c) for c in [*keys, *columns]])
    return kept.unionByName(added)


def split_key_updates(events: DataFrame) -> DataFrame:
    """Rewrite key-changing updates as ('d' old key, seq 0) then ('c' new key, seq 1)."""
    moved = (
        (F.col("op") == "u")
        & F.col("before_id").isNotNull()
        & F.col("after_id").isNotNull()
        & (F.col("before_id") != F.col("after_id"))
    )
    one = F.array(F.struct(F.lit(0).alias("seq"), F.col("id").alias("id"), F.col("op").alias("op")))
    two = F.array(
        F.struct(F.lit(0).alias("seq"), F.col("before_id").alias("id"), F.lit("d").alias("op")),
        F.struct(F.lit(1).alias("seq"), F.col("after_id").alias("id"), F.lit("c").alias("op")),
    )
    out = events.select("partition", "offset", F.explode(F.when(moved, two).otherwise(one)).alias("_e"))
    return out.select("partition", "offset", F.col("_e.seq").cast("int").alias("seq"), "_e.id", "_e.op")


def add_tombstones(records: DataFrame) -> DataFrame:
    """Each record once (seq 0); after each delete a tombstone of the same key (seq 1)."""
    rec = F.struct(F.lit(0).alias("seq"), F.lit(False).alias("tombstone"))
    tomb = F.struct(F.lit(1).alias("seq"), F.lit(True).alias("tombstone"))
    rows = F.when(F.col("op") == "d", F.array(rec, tomb)).otherwise(F.array(rec))
    out = records.select("topic", "partition", "offset", "key_id", F.explode(rows).alias("_r"))
    return out.select("topic", "partition", "offset", F.col("_r.seq").cast("int").alias("seq"), "key_id", "_r.tombstone")


def compact_log(records: DataFrame) -> DataFrame:
    """Log compaction: per topic and key (bytes) keep the highest offset; drop tombstoned keys.

    A per-key maximum combined map-side: a key with many records sends one
    partial row per task.
    """
    keyed = records.filter(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "key").agg(
        F.max(F.struct("offset", "partition", F.col("value").isNull().alias("tombstone"))).alias("_l")
    )
    kept = last.filter(~F.col("_l.tombstone"))
    return kept.select("topic", F.col("_l.partition").alias("partition"), F.col("_l.offset").alias("offset"))


def expire_log(records: DataFrame, cutoff: Column, max_bytes: int) -> DataFrame:
    """Keep records at or after ``cutoff`` whose partition holds at most ``max_bytes``
    of values from that record to the newest (the record itself included).

    The retained bytes are summed from the newest offset backwards within
    slices of ``LOG_SLICE`` offsets, and over the slices' totals, so one large
    partition of the log is not gathered into one task.
    """
    sized = records.select(
        "topic", "partition", "offset", "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes")
    )
    offsets = sequence.slices("offset", LOG_SLICE)
    summed = sequence.over_newer(sized, ["topic", "partition"], ["offset"], offsets, "_bytes", "_retained", "sum", own=True)
    keep = (F.col("timestamp") >= cutoff) & (F.col("_retained") <= F.lit(max_bytes))
    return summed.filter(keep).select("topic", "partition", "offset")


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 UTC text (``...Z``), independent of the session time zone."""
    micros = F.unix_micros(ts)
    ntz = times.micros_to_ntz(micros)
    whole = F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ntz, ".SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(whole, F.when(F.pmod(micros, F.lit(1000000)) != 0, frac).otherwise(F.lit("")), F.lit("Z"))
    )


def _field(name: str, type_: str, optional: bool = True, logical: str | None = None) -> dict:
    out = {"type": type_, "optional": optional, "field": name}
    if logical:
        out["name"] = logical
    return out


def users_value_schema(topic: str) -> dict:
    """Embedded schema of a users envelope (row image fields, op)."""
    image = [
        _field("id", "int64", False),
        _field("name", "string"),
        _field("email", "string"),
        _field("password", "string"),
        _field("created_on", "string", True, "org.capture.time.ZonedTimestamp"),
        _field("phone", "string"),
    ]
    return {
        "type": "struct",
        "optional": False,
        "name": f"{topic}.Envelope",
        "fields": [
            {"type": "struct", "fields": image, "optional": True, "name": f"{topic}.Value", "field": "before"},
            {"type": "struct", "fields": image, "optional": True, "name": f"{topic}.Value", "field": "after"},
            _field("op", "string", False),
        ],
    }


def key_schema(topic: str) -> dict:
    return {"type": "struct", "fields": [_field("id", "int64", False)], "optional": False, "name": f"{topic}.Key"}


def encode_change_events(changes: DataFrame, topic: str, image_columns: Sequence[str]) -> DataFrame:
    """Key and value JSON envelopes for change events with ``before``/``after`` structs.

    Null fields are written as JSON null rather than left out, and timestamps
    as ISO-8601 UTC text.  Each envelope embeds its schema, so a reader needs
    no registry.
    """
    import json

    def image(side: str) -> Column:
        fields = []
        for c in ["id", *image_columns]:
            v = F.col(side)[c]
            if c == "created_on":
                v = iso_utc(v)
            fields.append(v.alias(c))
        return F.when(F.col(side).isNotNull(), F.struct(*fields))

    opts = {"ignoreNullFields": "false"}
    key = F.to_json(F.struct(F.struct(F.col("id").alias("id")).alias("payload")), opts)
    key_text = F.concat(F.lit('{"schema":' + json.dumps(key_schema(topic)) + ","), F.expr("substring(_k, 2)"))
    payload = F.struct(image("before").alias("before"), image("after").alias("after"), F.col("op").alias("op"))
    value = F.to_json(F.struct(payload.alias("payload")), opts)
    value_text = F.concat(F.lit('{"schema":' + json.dumps(users_value_schema(topic)) + ","), F.expr("substring(_v, 2)"))
    staged = changes.select(F.col("id").alias("key_id"), key.alias("_k"), value.alias("_v"))
    return staged.select(F.lit(topic).alias("topic"), "key_id", key_text.alias("key"), value_text.alias("value"))


def keyed_log(events: DataFrame, key: str, order: Sequence[str], partitions: int) -> DataFrame:
    """Publish events into ``partitions`` log partitions: a key always maps to one
    partition (hash of the key) and offsets count 0, 1, 2, ... per partition in
    the given order.  Records without a key are spread by a hash of the whole
    record.  Numbering uses a range-partitioned sort with per-task offsets, not
    a window per log partition.
    """
    spread = F.xxhash64(*[F.col(c) for c in events.columns])
    hashed = F.when(F.col(key).isNull(), spread).otherwise(F.xxhash64(F.col(key)))
    part = F.pmod(hashed, F.lit(partitions)).cast("int")
    tagged = events.withColumn("partition", part)
    numbered = sequence.with_position(tagged, list(order), "_pos", group=["partition"])
    return numbered.withColumn("offset", F.col("_pos") - 1).drop("_pos")

"""Flatten landing rows into typed change events.

One ``select`` over the landing scan parses both JSON columns once and derives
every column the jobs read.  Unused columns are pruned by Catalyst (and the
JSON parser then skips the unused subtrees), so a job that only needs keys and
offsets never decodes row images.

A landing row is *valid* when both columns are JSON and nothing else, the record
key ``key.payload.id`` is present and the envelope ``payload.op`` is present.
Invalid rows carry a ``reason``: ``bad_json``, else ``null_key``, else
``null_op``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect
from cdcflow.functions.envelope import (
    CONTENT_SCHEMA,
    CONTENT_SCHEMA_NO_IMAGES,
    METADATA_SCHEMA,
    text_struct,
    as_int,
    as_long,
    parse_document,
    parse_object,
)

RAW = ("record_metadata", "record_content")


def _image_schema(dialect: Dialect):
    return text_struct(*dialect.image_names)


def image_columns(after_json: Column, dialect: Dialect) -> list[tuple[str, Column]]:
    """``(name, column)`` pairs of the typed row image (``after_id`` and the data columns),
    decoded from the image's JSON text."""
    a = parse_object(after_json, _image_schema(dialect))
    return [("after_id" if f.name == "id" else f.name, f.decode(a[f.name]).cast(f.type)) for f in dialect.image]


def _image_parts(payload: Column, dialect: Dialect, images: bool) -> list[Column]:
    if not images:
        return [
            F.lit(None).cast("bigint").alias("before_id"),
            F.lit(None).cast("string").alias("after_json"),
            F.lit(None).cast(_image_schema(dialect)).alias("_a"),
        ]
    return [
        as_long(parse_object(payload["before"], text_struct("id"))["id"]).alias("before_id"),
        payload["after"].alias("after_json"),
        parse_object(payload["after"], _image_schema(dialect)).alias("_a"),
    ]


def _parsed_or_null(column: str, schema, wanted: bool) -> Column:
    if wanted:
        return parse_document(F.col(column), schema)
    return F.struct(F.lit(None).cast(schema).alias("doc"), F.lit(False).alias("json"))


def reason_column(meta_ok: Column, content_ok: Column, key_id: Column, op: Column) -> Column:
    return (
        F.when(~(meta_ok & content_ok), F.lit("bad_json"))
        .when(key_id.isNull(), F.lit("null_key"))
        .when(op.isNull(), F.lit("null_op"))
    )


def flatten(
    landing: DataFrame,
    dialect: Dialect,
    keep_raw: bool = False,
    metadata: bool = True,
    content: bool = True,
    images: bool = True,
) -> DataFrame:
    """All landing rows with typed event columns and a ``reason`` (null when valid).

    Columns: ``table_name, topic, partition, offset, create_time_ms, key_id, op,
    ts_ms_cdc, ts_ms_sourcedb, source, <positions>, before_id, after_id, after_json,
    <image columns but id>, meta_ok, content_ok, row_hash, reason`` and, with
    ``keep_raw``, the two JSON text columns.  A job that reads only one of the
    documents can skip parsing the other (``metadata=False`` or
    ``content=False``); its columns are then null and ``reason`` is not
    meaningful.  ``images=False`` skips the row images (``before``/``after``),
    whose columns are then null; validity is unaffected.
    """
    content_schema = CONTENT_SCHEMA if images else CONTENT_SCHEMA_NO_IMAGES
    # The two documents are parsed inside a one-element ``inline``: a filter on
    # parsed fields can then not be pushed below the parse, which would inline
    # ``from_json`` into every predicate and parse each document several times.
    # The text columns stay outside the generated struct, so jobs that do not
    # read them drop them from the generator's output.
    passthrough = [c for c in landing.columns if c not in RAW]
    parsed = landing.select(
        *RAW,
        *passthrough,
        F.inline(
            F.array(
                F.struct(
                    _parsed_or_null("record_metadata", METADATA_SCHEMA, metadata).alias("_m"),
                    _parsed_or_null("record_content", content_schema, content).alias("_c"),
                )
            )
        ),
    )
    m, c = F.col("_m.doc"), F.col("_c.doc")
    p = c["payload"]
    src = p["source"]
    meta_ok = F.col("_m.json")
    content_ok = F.col("_c.json")
    key_id = as_long(m["key"]["payload"]["id"])
    op = p["op"]
    with_image = parsed.select(
        *RAW,
        *passthrough,
        F.lit(dialect.landing_table).alias("table_name"),
        m["topic"].alias("topic"),
        as_int(m["partition"]).alias("partition"),
        as_long(m["offset"]).alias("offset"),
        as_long(m["CreateTime"]).alias("create_time_ms"),
        F.floor(as_long(m["CreateTime"]) / 60000).alias("arrival_minute"),
        key_id.alias("key_id"),
        op.alias("op"),
        as_long(p["ts_ms"]).alias("ts_ms_cdc"),
        as_long(src["ts_ms"]).alias("ts_ms_sourcedb"),
        src.alias("source"),
        *[fn(src).cast(t).alias(name) for name, fn, t in dialect.positions],
        *_image_parts(p, dialect, images),
        meta_ok.alias("meta_ok"),
        content_ok.alias("content_ok"),
        F.xxhash64(*RAW).alias("row_hash"),
        reason_column(meta_ok, content_ok, key_id, op).alias("reason"),
    )
    a = F.col("_a")
    image = [f.decode(a[f.name]).cast(f.type).alias("after_id" if f.name == "id" else f.name) for f in dialect.image]
    keep = list(RAW) if keep_raw else []
    return with_image.select(
        *keep,
        *[c for c in passthrough if c != "table_name"],
        "table_name",
        "topic",
        "partition",
        "offset",
        "create_time_ms",
        "arrival_minute",
        "key_id",
        "op",
        "ts_ms_cdc",
        "ts_ms_sourcedb",
        "source",
        *dialect.position_names,
        "before_id",
        *image,
        "after_json",
        "meta_ok",
        "content_ok",
        "row_hash",
        "reason",
    )


def valid_events(landing: DataFrame, dialect: Dialect, images: bool = True) -> DataFrame:
    """Valid rows only, duplicates kept, with the record key as ``id``."""
    ev = flatten(landing, dialect, images=images)
    return ev.filter(F.col("reason").isNull()).withColumnRenamed("key_id", "id")


def distinct_events(events: DataFrame) -> DataFrame:
    """Identical landing rows counted once.

    Rows are identical when both JSON columns are equal; the pair is
    represented by ``(table_name, partition, offset, row_hash)`` so that the shuffle moves a
    few fixed-width columns instead of the documents.  The aggregate combines
    map-side, so a heavily repeated record costs one row per task.
    """
    return events.dropDuplicates(["table_name", "partition", "offset", "row_hash"])


def rejects(landing: DataFrame, dialect: Dialect) -> DataFrame:
    """Invalid landing rows with their reason and the unchanged JSON text."""
    ev = flatten(landing, dialect, keep_raw=True)
    return ev.filter(F.col("reason").isNotNull()).select("table_name", *RAW, "reason")

"""Landing volume per table and five-minute window, kept current by a stream.

The windowed counts are a streaming aggregation without a watermark: a row
that arrives late still updates its window (state is kept per table and
window, which grows with the time span, not with the rows).  Each micro-batch
emits the windows it changed (update mode), and they replace their earlier
values in a versioned result table, so a restart neither loses nor double
counts rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcflow.functions.envelope import CONTENT_SCHEMA, METADATA_SCHEMA, as_long, parse_document
from cdcflow.sources import sinks

KEYS = ["table_name", "window_start"]


def volume_rows(landing: DataFrame, table_name: str) -> DataFrame:
    """Rows whose metadata parses, with landing time and capture-to-landing delay."""
    parsed = landing.select(
        F.inline(
            F.array(
                F.struct(
                    parse_document(F.col("record_metadata"), METADATA_SCHEMA).alias("_m"),
                    parse_document(F.col("record_content"), CONTENT_SCHEMA).alias("_c"),
                )
            )
        )
    )
    create_ms = as_long(F.col("_m.doc.CreateTime"))
    ts = as_long(F.col("_c.doc.payload.ts_ms"))
    return parsed.filter("_m.json").select(
        F.lit(table_name).alias("table_name"),
        F.timestamp_millis(create_ms).alias("create_time"),
        (create_ms - ts).alias("delay_ms"),
    )


def volume(rows: DataFrame, minutes: int = 5) -> DataFrame:
    w = F.window("create_time", f"{minutes} minutes")
    agg = rows.groupBy("table_name", w.alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.max("delay_ms").alias("max_delay_ms")
    )
    return agg.select("table_name", F.col("w.start").alias("window_start"), "records", "max_delay_ms")


def volume_stream(
    landings: Sequence[tuple[str, DataFrame]], target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the volume stream over several landing streams (``(table_name, stream)`` pairs)."""
    rows = reduce(lambda a, b: a.unionByName(b), [volume_rows(s, name) for name, s in landings])
    agg = volume(rows)
    spark = rows.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{sinks.stream_id(spark, checkpoint)}-{batch_id}"
        if sinks.has_batch(spark, target, name) or batch.isEmpty():
            return
        old = sinks.read_latest(spark, target)
        new = batch if old is None else old.join(batch.select(*KEYS), KEYS, "left_anti").unionByName(batch)
        sinks.write_next(new, target, name)

    writer = agg.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def current_volume(spark, target: str) -> DataFrame:
    found = sinks.read_latest(spark, target)
    if found is None:
        return spark.createDataFrame([], "table_name string, window_start timestamp, records bigint, max_delay_ms bigint")
    return found

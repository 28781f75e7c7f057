"""Continuous landing: topic records read as a stream, landed in timed batches.

Each micro-batch drops tombstones, routes records to their landing tables,
skips records already landed (in the existing landing tables or an earlier
batch) and appends the rest under ``<out>/land_seq=<n>/table_name=<t>``.
An idle batch writes nothing.  ``land_seq`` lets downstream streams apply later
landings after earlier ones.

What is done is kept as spans of offsets under ``<out>/_offsets``: once for the
landing tables, then with each batch.  A batch reads these, never the rows that
were landed before it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdcflow.operators import ingest, offsets
from cdcflow.sources import sinks

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("key_id", T.LongType()),
        T.StructField("record_metadata", T.StringType()),
        T.StructField("record_content", T.StringType()),
        T.StructField("land_seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
    ]
)


def landed_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All rows that complete batches have landed."""
    complete = [f"{out.rstrip('/')}/{name}" for name in sinks.complete_folders(spark, out, "land_seq=")]
    if not complete:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).option("basePath", out).parquet(*complete)


def done_offsets(spark: SparkSession, out: str, landings: Sequence[DataFrame]) -> DataFrame:
    """Spans of the offsets in the landing tables, found when a folder is first used, and of all batches since."""
    folder = f"{out.rstrip('/')}/_offsets"
    if not sinks.is_complete(spark, f"{folder}/set=tables"):
        offsets.spans(ingest.landed_positions(landings)).write.mode("overwrite").parquet(f"{folder}/set=tables")
    return spark.read.parquet(*(f"{folder}/{name}" for name in sinks.complete_folders(spark, folder, "set=")))


def land_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    stream: str,
    routes: DataFrame,
    landings: Sequence[DataFrame],
    out: str,
) -> bool:
    """Land one micro-batch of topic records; returns False when nothing was written.

    A batch first notes the number of its landing, then lands, then adds its
    offsets to those that are done.  A repeated batch goes on from what it finds:
    it does nothing, or only adds its offsets, or writes its landing again.  A
    stream with a new checkpoint finds the offsets of the one before it.
    """
    out, name = out.rstrip("/"), f"{stream}-{batch_id}"
    if sinks.is_complete(spark, f"{out}/_offsets/set={name}"):
        return False
    noted = [int(note.split("=")[1]) for note in sinks.folders(spark, f"{out}/_batches", f"{name}=")]
    number = noted[0] if noted else 1 + max((int(n.split("=")[1]) for n in sinks.folders(spark, out, "land_seq=")), default=0)
    written = False
    if not (noted and sinks.is_complete(spark, f"{out}/land_seq={number}")):
        unseen = offsets.outside(batch, done_offsets(spark, out, landings))
        new = ingest.to_landing_rows(unseen, routes).persist()
        written = new.count() > 0
        if written:
            sinks.ensure_dir(spark, f"{out}/_batches/{name}={number}")
            new.write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/land_seq={number}")
        new.unpersist()
    offsets.spans(batch).write.mode("overwrite").parquet(f"{out}/_offsets/set={name}")
    return written


def ingest_stream(
    records_stream: DataFrame,
    routes: DataFrame,
    landings: Sequence[DataFrame],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the landing stream; ``trigger`` defaults to one-minute batches."""
    spark = records_stream.sparkSession
    sinks.ensure_dir(spark, out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, batch_id, sinks.stream_id(spark, checkpoint), routes, landings, out)

    writer = records_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()


def landed_stream(spark: SparkSession, out: str, table_name: str) -> DataFrame:
    """Rows landed by ``ingest_stream`` for one table, read as a stream.

    All have ``land_seq`` 1: they rank after the rows of the landing table
    itself and, among each other, by the minute in which they arrived, however
    the records fell into batches.
    """
    sinks.ensure_dir(spark, out)
    s = spark.readStream.schema(LANDED_SCHEMA).option("basePath", out).parquet(out)
    return s.filter(F.col("table_name") == table_name).select("record_metadata", "record_content", F.lit(1).cast("bigint").alias("land_seq"))

"""Replicas of chosen topics, whatever the fields of their keys.

A row is known by all fields of its record key.  Per topic, the record with the
highest offset decides: it holds the current row, or says that there is none.
Delete markers stay in the stored state, so records may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdcflow.functions.envelope import parse_document, text_struct
from cdcflow.operators.replica import DELETE, newest_per_key
from cdcflow.sources import buckets, sinks, streams

_KEY = T.StructType([T.StructField("payload", T.MapType(T.StringType(), T.StringType()))])
_VALUE = T.StructType([T.StructField("payload", text_struct("op", "after"))])
_ORDER = ["offset", "partition"]


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with ``identity``, the sorted fields of their key, and what they say of its row.

    Left out are records without a key of at least one field and none null, and
    records whose value is neither missing nor an event with an operation.
    """
    key, value = (parse_document(F.col(c).cast("string"), schema).alias(f"{c}_json") for c, schema in (("key", _KEY), ("value", _VALUE)))
    parsed = records.select("topic", "partition", "offset", F.col("value").isNull().alias("empty"), F.inline(F.array(F.struct(key, value))))
    fields, event = F.map_entries("key_json.doc.payload"), F.col("value_json.doc.payload")
    usable = (F.size(fields) > 0) & ~F.exists(fields, lambda f: f["value"].isNull()) & (F.col("empty") | event["op"].isNotNull())
    gone = F.col("empty") | (event["op"] == DELETE)
    return parsed.where(usable).select("topic", "partition", "offset", F.array_sort(fields).alias("identity"), event["op"].alias("op"), event["after"].alias("row_image"), gone.alias("gone"))


def merge_topic(records: DataFrame, target: str, batch: str) -> bool:
    """Merge keyed records of one topic into its replica; False if there are none or the batch is known."""
    spark = records.sparkSession
    if sinks.has_batch(spark, target, batch) or records.isEmpty():
        return False
    state = buckets.read(spark, target, ["identity"], touched_by=records)
    rows = records if state is None else state.unionByName(records)
    buckets.write(newest_per_key(rows, _ORDER, ["identity"]), target, batch, ["identity"])
    return True


def replicate_topics(records: DataFrame, topics: Sequence[str], target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow the topics of a record stream; each has a replica in a folder of its name under ``target``."""
    spark = records.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{sinks.stream_id(spark, checkpoint)}-{batch_id}"
        rows = keyed_records(batch).persist()
        for topic in topics:
            merge_topic(rows.where(F.col("topic") == topic), f"{target.rstrip('/')}/{topic}", name)
        rows.unpersist()

    writer = streams.read_change_topics(records, list(topics)).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def topic_rows(spark: SparkSession, topics: Sequence[str], target: str) -> DataFrame:
    """The current rows of all topics: ``topic, partition, offset, op, row_key, row_image``."""
    stored = [buckets.read(spark, f"{target.rstrip('/')}/{topic}") for topic in topics]
    row_key = F.array_join(F.transform("identity", lambda f: F.concat_ws("=", f["key"], f["value"])), ",")
    columns = ["topic", "partition", "offset", "op", row_key.alias("row_key"), "row_image"]
    none = spark.createDataFrame([], "topic string, partition int, offset bigint, op string, row_key string, row_image string")
    for rows in stored:
        none = none if rows is None else none.union(rows.where("not gone").select(*columns))
    return none

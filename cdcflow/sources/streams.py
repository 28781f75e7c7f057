"""Streaming readers for landing tables and topic records kept as Parquet.

A table folder may hold each table as a single ``<name>.parquet`` file next to
other tables; the file source then watches the folder with a file-name filter.
A table kept as its own folder of files is watched directly.  Schemas are
given up front, as a file stream requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.sources.sinks import is_folder
from cdcflow.sources.tables import table_path

LANDING_SCHEMA = T.StructType(
    [T.StructField("record_metadata", T.StringType()), T.StructField("record_content", T.StringType())]
)

TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def read_table_stream(
    spark: SparkSession, root: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    table = table_path(root, name)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def landing_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table_stream(spark, root, table, LANDING_SCHEMA)


def topic_record_stream(spark: SparkSession, root: str, name: str = "topic_records") -> DataFrame:
    return read_table_stream(spark, root, name, TOPIC_RECORD_SCHEMA)


def read_change_topics(records: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the given topics from the beginning of the log (batch or stream).

    The topic list is a literal ``IN`` filter, pushed into the scan.
    """
    return records.filter(F.col("topic").isin(list(topics)))


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Topic records from a Kafka cluster, from the earliest retained offset.

    Needs Spark's Kafka connector on the classpath; the columns are those the
    Parquet readers above produce, so every job accepts either source.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    return reader.load().select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields])

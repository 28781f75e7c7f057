"""Writers for replicas, quarantine and landing tables.

Every job writes to a location it was given; nothing here deletes data.  A
replica that is updated by many runs is kept as numbered versions
(``<target>/v=<n>-<batch>``): a run reads the newest complete version and writes the
next one, so a job never overwrites the files it is reading, and a failed run
leaves the previous version intact.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from cdcflow.session import work_path

COMPLETE = "_SUCCESS"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read to the shared work folder, and read them back.

    They are computed once, and a lost executor costs only the tasks that ran on it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, work_path(df.sparkSession, name)))


def filesystem(spark: SparkSession, path: str):
    """The file system that Spark itself uses for a path, and the path on it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/{COMPLETE}")


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names under a path that begin with a prefix; none if the path is missing."""
    if not exists(spark, path):
        return []
    fs, jpath = filesystem(spark, path)
    return sorted(name for status in fs.listStatus(jpath) if (name := status.getPath().getName()).startswith(prefix))


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the completely written folders under a path that begin with a prefix."""
    return [name for name in folders(spark, path, prefix) if is_complete(spark, f"{path.rstrip('/')}/{name}")]


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, so a file stream can watch it."""
    fs, jpath = filesystem(spark, path)
    fs.mkdirs(jpath)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to the stream of a checkpoint; a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"].replace("-", "")


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    return sorted((int(name[2:].split("-")[0]), name) for name in complete_folders(spark, target, "v="))


def list_versions(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the complete versions under ``target``, ascending."""
    return [number for number, _ in _versions(spark, target)]


def has_batch(spark: SparkSession, target: str, batch: str) -> bool:
    """Whether a complete version holds this batch of this stream."""
    return any(name.endswith(f"-{batch}") for _, name in _versions(spark, target))


def read_latest(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version, or None before the first."""
    found = _versions(spark, target)
    return spark.read.parquet(f"{target.rstrip('/')}/{found[-1][1]}") if found else None


def write_next(df: DataFrame, target: str, batch: str) -> str:
    """Write the version after the newest, named for the batch (stream id and number) that made it.

    Spark's committer marks it complete only on success, so a failed attempt
    is written again, and a repeated batch is recognised by its name whatever
    other streams have written since.
    """
    number = max(list_versions(df.sparkSession, target), default=0) + 1
    path = f"{target.rstrip('/')}/v={number}-{batch}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_keyed_log(records: DataFrame, path: str, partition_col: str = "partition", offset_col: str = "offset") -> str:
    """Write a keyed log: one folder per log partition, records in offset order.

    Each log partition is written by its own task(s) after a shuffle on the
    partition column, sorted by offset inside the task.
    """
    ordered = records.repartition(partition_col).sortWithinPartitions(partition_col, offset_col)
    ordered.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    return path

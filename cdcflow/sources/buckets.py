"""A keyed table in buckets, of which an update rewrites only those that it touches.

Keys are dealt into buckets by their hash.  Each version of the table is a small
list that names the folder of every bucket; a new version writes new folders for
the buckets it changed and takes over the others from the version before.  Files
are never changed or removed, so readers of older versions are not disturbed and
a failed update leaves nothing but folders that no version names.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.sources import sinks

#: Buckets of a new table.  Choose so many that one fits a task; the number stays with the table.
BUCKETS = 32


def bucket(keys: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


def _folders(spark: SparkSession, target: str) -> tuple[int, dict[int, str]]:
    """The number of buckets and the folder of each one that holds rows, in the newest version."""
    version = sinks.read_latest(spark, target)
    rows = version.collect() if version is not None else []  # at most one row per bucket
    return (rows[0]["buckets"] if rows else 0), {row["bucket"]: row["folder"] for row in rows}


def read(spark: SparkSession, target: str, keys: Sequence[str] = (), touched_by: DataFrame | None = None) -> DataFrame | None:
    """The table's rows, or only those in buckets that hold a key of ``touched_by``; None if there are none."""
    count, folders = _folders(spark, target)
    if touched_by is not None and folders:
        touched = {row[0] for row in touched_by.select(bucket(keys, count)).distinct().collect()}
        folders = {number: folder for number, folder in folders.items() if number in touched}
    return spark.read.parquet(*folders.values()) if folders else None


def write(rows: DataFrame, target: str, batch: str, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Make the version after the newest, in which ``rows`` replace the whole content of their buckets.

    ``batch`` names the update, so that a repeated one is recognised by ``sinks.has_batch``.
    """
    spark = rows.sparkSession
    count, folders = _folders(spark, target)
    count = count or buckets
    data = f"{target.rstrip('/')}/data/{batch}-{uuid.uuid4().hex[:8]}"
    dealt = rows.withColumn("bucket", bucket(keys, count)).repartition("bucket")
    sinks.write_table(dealt, data, ["bucket"])
    fs, path = sinks.filesystem(spark, data)
    new = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    folders |= {int(name.split("=")[1]): f"{data}/{name}" for name in new if name.startswith("bucket=")}
    version = [(number, count, folder) for number, folder in sorted(folders.items())]
    sinks.write_next(spark.createDataFrame(version, "bucket int, buckets int, folder string").coalesce(1), target, batch)

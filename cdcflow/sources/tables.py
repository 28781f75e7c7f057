"""Table locations and readers.

Tables live in one folder as ``<name>.parquet``.  Readers return plain
DataFrames so that Catalyst can push filters and prune columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import Dialect

LANDING_USERS = "cdc_mysql_inventory_users"
LANDING_PRODUCT = "cdc_postgres_inventory_product"
TOPIC_RECORDS = "topic_records"
TOPIC_ROUTES = "topic_routes"
SOURCE_USERS = "source_users"
SOURCE_PRODUCT = "source_product"
TASK_HISTORY = "task_history"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str, dialect: Dialect) -> DataFrame:
    """The whole landing table of one dialect: ``record_metadata, record_content``."""
    return read_table(spark, root, dialect.landing_table)


def dump_at(dumps: DataFrame, which: str = "latest") -> DataFrame:
    """Rows of one source dump: the latest (or earliest) ``dumped_at``.

    The dump time is found with a global aggregate (one row) and applied as a
    broadcast semi join, so the scan is read once per side and never sorted.
    """
    agg = F.max("dumped_at") if which == "latest" else F.min("dumped_at")
    stamp = dumps.agg(agg.alias("dumped_at"))
    return dumps.join(F.broadcast(stamp), "dumped_at", "left_semi")


def latest_dump(dumps: DataFrame) -> DataFrame:
    return dump_at(dumps, "latest")


def earliest_dump(dumps: DataFrame) -> DataFrame:
    return dump_at(dumps, "earliest")

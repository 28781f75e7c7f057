"""History jobs: row versions, point-in-time states and derived counts."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import DIALECTS, MYSQL_USERS, POSTGRES_PRODUCT
from cdcflow.operators import history
from cdcflow.plans.replicas import valid_events

STATE_AS_OF_MS = 1773619200000  # 2026-03-16T00:00:00Z
CHANGES_FROM_MS = 1773014400000  # 2026-03-09T00:00:00Z
CHANGES_TO_MS = 1774224000000  # 2026-03-23T00:00:00Z
CAPTURE_FIRST_DAY = date(2026, 3, 2)
CAPTURE_LAST_DAY = date(2026, 3, 29)

USERS_COMPARED = ["name", "email", "password", "created_on", "phone"]


def users_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Users landing history as row versions with validity intervals."""
    return history.row_history(valid_events(spark, root, MYSQL_USERS), MYSQL_USERS)


def product_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Product landing history as row versions with validity intervals."""
    return history.row_history(valid_events(spark, root, POSTGRES_PRODUCT), POSTGRES_PRODUCT)


def users_state_as_of(spark: SparkSession, root: str, as_of_ms: int = STATE_AS_OF_MS) -> DataFrame:
    """The users table as it stood at a past capture time."""
    state = history.state_as_of(valid_events(spark, root, MYSQL_USERS), MYSQL_USERS, as_of_ms)
    return state.select("id", *MYSQL_USERS.data_columns, "cdc_operation", "ts_ms_cdc")


def product_state_as_of(spark: SparkSession, root: str, as_of_ms: int = STATE_AS_OF_MS) -> DataFrame:
    """The product table as it stood at a past capture time."""
    state = history.state_as_of(valid_events(spark, root, POSTGRES_PRODUCT), POSTGRES_PRODUCT, as_of_ms)
    return state.select("id", *POSTGRES_PRODUCT.data_columns, "cdc_operation", "ts_ms_cdc")


def users_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Net users changes between two capture times, from two point-in-time states."""
    a = users_state_as_of(spark, root, CHANGES_FROM_MS)
    b = users_state_as_of(spark, root, CHANGES_TO_MS)
    diff = history.changes_between(a, b, ["id"], USERS_COMPARED)
    return diff.select(
        "id", "op", F.col("_a.password").alias("before_password"), F.col("_b.password").alias("after_password")
    )


def live_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Live users rows at the end of each capture day."""
    ev = valid_events(spark, root, MYSQL_USERS, images=False)
    return history.live_rows_by_day(ev, MYSQL_USERS, CAPTURE_FIRST_DAY, CAPTURE_LAST_DAY)


def recreated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys deleted and later inserted again, in both landing tables."""
    frames = [history.recreated_keys(valid_events(spark, root, d, images=False), d) for d in DIALECTS]
    return reduce(lambda a, b: a.unionByName(b), frames)


def product_changes_between(spark: SparkSession, root: str) -> DataFrame:
    """Net product changes between two capture times, from two point-in-time states."""
    a = product_state_as_of(spark, root, CHANGES_FROM_MS)
    b = product_state_as_of(spark, root, CHANGES_TO_MS)
    diff = history.changes_between(a, b, ["id"], ["name", "description", "created_on"])
    return diff.select(
        "id",
        "op",
        F.col("_a.description").alias("before_description"),
        F.col("_b.description").alias("after_description"),
    )

"""Source-side workload jobs: inserts, updates and deletes over the latest dump, and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS
from cdcflow.functions.times import micros_to_ntz
from cdcflow.operators import mutations
from cdcflow.plans.replicas import valid_events
from cdcflow.sources import tables

USERS_COLUMNS = ["id", "name", "email", "password", "created_on", "phone"]
PRODUCT_COLUMNS = ["id", "name", "description", "created_on"]
INSERT_CREATED_ON_MS = 1774828800000  # 2026-03-30T00:00:00Z, default creation time of inserted rows
SIGNUP_YEAR_FROM_MS = 1767225600000  # 2026-01-01T00:00:00Z
SIGNUP_YEAR_TO_MS = 1798761600000  # 2027-01-01T00:00:00Z
TOP_USERS_K = 2

# Invented products that staff add by hand, with their descriptions.
HAND_ENTERED_PRODUCTS = [
    ("shelf bracket, 20 cm", "steel, white, two screws"),
    ("desk lamp", "warm light, folds flat"),
    ("linen notebook", "160 dotted pages"),
]


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    return tables.latest_dump(tables.read_table(spark, root, tables.SOURCE_USERS)).select(*USERS_COLUMNS)


def latest_product(spark: SparkSession, root: str) -> DataFrame:
    return tables.latest_dump(tables.read_table(spark, root, tables.SOURCE_PRODUCT)).select(*PRODUCT_COLUMNS)


def insert_users_rows(spark: SparkSession, root: str) -> DataFrame:
    """Copies of this year's sign-ups inserted as new users rows with generated keys."""
    table = latest_users(spark, root)
    created = F.unix_millis("created_on")
    chosen = table.filter((created >= SIGNUP_YEAR_FROM_MS) & (created < SIGNUP_YEAR_TO_MS))
    new_rows = chosen.select(
        F.col("id").alias("_old_id"),
        F.lower("name").alias("name"),
        F.concat(F.regexp_replace(F.lower(F.trim("name")), " ", ""), F.lit("@example.com")).alias("email"),
        F.md5(F.col("id").cast("string")).alias("password"),
    )
    defaults = {"created_on": F.timestamp_millis(F.lit(INSERT_CREATED_ON_MS)), "phone": F.lit(None)}
    return mutations.insert_rows(table, new_rows, "id", ["_old_id"], defaults)


def update_users_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rotate the password of the two highest-id users and of the lowest-id user."""
    table = latest_users(spark, root)
    chosen = mutations.top_k_rows(table, "id", 2).select("id").unionByName(
        mutations.top_k_rows(table, "id", 1, descending=False).select("id")
    )
    new_password = F.md5(F.concat(F.lit("rotated-"), F.col("id").cast("string")))
    return mutations.update_rows(table, chosen, "id", {"password": new_password})


def delete_users_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delete the highest-id users row."""
    table = latest_users(spark, root)
    return mutations.delete_rows(table, mutations.top_k_rows(table, "id", 1), "id")


def deleted_but_present(spark: SparkSession, root: str) -> DataFrame:
    """Users rows of the latest dump whose key has a delete event in the landing history."""
    deleted = valid_events(spark, root, MYSQL_USERS, images=False).filter(F.col("op") == "d").select("id").distinct()
    return latest_users(spark, root).join(deleted, "id", "left_semi").select("id", "name", "email")


def min_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Smallest product key in the latest dump."""
    return mutations.min_key(latest_product(spark, root), "id", "min_id")


def top_users_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The last k users rows by key in the latest dump, ranked."""
    return mutations.top_k_rows(latest_users(spark, root), "id", TOP_USERS_K, descending=True, rank="rank")


def distinct_user_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses of both users dumps, without duplicates."""
    dumps = tables.read_table(spark, root, tables.SOURCE_USERS)
    first = tables.earliest_dump(dumps).select("email")
    last = tables.latest_dump(dumps).select("email")
    return mutations.union_distinct(first, last).filter(F.col("email").isNotNull())


def inline_values(spark: SparkSession, root: str) -> DataFrame:
    """Products inserted from a literal relation: names and descriptions as given, new keys."""
    rows = mutations.inline_values(spark, HAND_ENTERED_PRODUCTS, ["name", "description"])
    table = latest_product(spark, root)
    staged = rows.select(F.monotonically_increasing_id().alias("_seq"), "name", "description")
    created = micros_to_ntz(F.lit(INSERT_CREATED_ON_MS * 1000))
    return mutations.insert_rows(table, staged, "id", ["_seq"], {"created_on": created})

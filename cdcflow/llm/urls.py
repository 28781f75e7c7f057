"""Judge URLs by a list of rules on hosts and paths.

A rule such as ``example.org/es/`` fits the host and all its subdomains where
the path starts with the rule's.  Each URL is expanded into the host suffixes
and path prefixes of the shapes that occur in the list, and these are joined
with the rules on the first eight digits of their SHA-256 digests.  Matches are
then confirmed by the full digest, and the longest rule decides.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host and path of a URL: after the first "://", up to a slash, query or fragment.
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 8


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The expressions of a URL that could be rules: so many last labels, so many first characters."""
    made = [
        F.when((_labels(host) >= labels) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, size)))
        for labels, size in shapes
    ]
    return F.array_compact(F.array(*made)) if made else F.array().cast("array<string>")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, the ``rule`` that decides, and the ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict``;
    rules with a null in any of them are left out.  Where two rules of equal
    length fit, the one with the longer host decides, and "block" goes before
    "allow".  A page without a rule gets a null rule and the verdict
    ``otherwise``.  A null URL, or one without "://", has an empty host and
    path.  Columns of the pages that have one of the four names are replaced.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    shapes = rules.select(_labels(F.col("host")), F.length("path")).distinct().orderBy(F.expr("1"), F.expr("2")).collect()
    named = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"), "verdict")
    named = named.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, SHORT))

    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).drop("rule", "verdict")
    places = pages.select("host", "path").distinct()
    tried = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), [tuple(s) for s in shapes])).alias("tried"))
    tried = tried.withColumn("full", F.sha2("tried", 256)).withColumn("short", F.substring("full", 1, SHORT))
    rank = F.struct(F.length("rule"), "host_size", F.col("verdict") == "block", "rule")
    fitting = tried.join(named, "short").where("full = digest")
    decided = fitting.groupBy(F.col("host").alias("on"), F.col("path").alias("under")).agg(F.max_by(F.struct("rule", "verdict"), rank).alias("decided"))

    found = pages.join(decided, (F.col("host") == F.col("on")) & (F.col("path") == F.col("under")), "left")
    verdict = F.coalesce("decided.verdict", F.lit(otherwise))
    return found.withColumns({"rule": F.col("decided.rule"), "verdict": verdict}).drop("on", "under", "decided")

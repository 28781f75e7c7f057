"""Bulk table mutations: insert with generated keys, update and delete chosen rows.

These are the source-side statements of a change workload, written as
DataFrame transformations of a whole table: the result is the new table.
Rows are chosen by small key sets (top-k by key, the minimum key) that are
bounded by construction and therefore broadcast.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.operators.sequence import with_position


def top_k_rows(table: DataFrame, key: str, k: int, descending: bool = True, rank: str | None = None) -> DataFrame:
    """The first or last ``k`` rows by ``key`` (a top-k sort; each task keeps only k rows)."""
    order = F.col(key).desc() if descending else F.col(key).asc()
    top = table.orderBy(order).limit(k)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(order)).cast("int"))
    return top


def min_key(table: DataFrame, key: str, name: str) -> DataFrame:
    """The smallest key as a one-row table."""
    return table.agg(F.min(key).alias(name))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """``UNION``: all rows of all frames, duplicates removed."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def insert_rows(
    table: DataFrame,
    new_rows: DataFrame,
    key: str,
    order: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Append ``new_rows`` with generated increasing keys after the table's largest key.

    Keys are ``max(key) + n`` with n = 1, 2, ... following ``order``; the
    numbering is distributed (``with_position``) rather than a global window.
    Missing columns take ``defaults`` or null.
    """
    top = table.agg(F.max(key).alias("_max")).first()["_max"] or 0
    numbered = with_position(new_rows, list(order), "_n")
    cols = []
    for f in table.schema.fields:
        if f.name == key:
            cols.append((F.lit(top) + F.col("_n")).cast(f.dataType).alias(key))
        elif defaults and f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        elif f.name in new_rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return table.unionByName(numbered.select(*cols))


def update_rows(table: DataFrame, chosen: DataFrame, key: str, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` to rows whose key is in ``chosen``; other rows are unchanged.

    ``chosen`` is a small key set (bounded by how it was selected) and is
    broadcast into a left join.
    """
    hit = chosen.select(key).distinct().withColumn("_hit", F.lit(True))
    j = table.join(F.broadcast(hit), key, "left")
    cols = []
    for c in table.columns:
        if c in assignments:
            cols.append(F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def delete_rows(table: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is in the small key set ``chosen``."""
    return table.join(F.broadcast(chosen.select(key).distinct()), key, "left_anti")


def inline_values(spark, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A literal relation (SQL ``VALUES``) with the given column names."""
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in r) + ")" for r in rows)
    cols = ", ".join(columns)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({cols})")


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    escaped = str(v).replace(chr(92), chr(92) * 2).replace("'", chr(92) + "'")
    return "'" + escaped + "'"

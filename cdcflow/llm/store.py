"""Intermediate tables, written to the folder that all executors share."""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa
from pyspark.sql import DataFrame

from cdcflow.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back.

    This cuts the lineage: a lost executor costs only the tasks that ran on
    it, and the row counts are known when the next join is planned.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let the session hand Python workers at most 8 MB of texts at a time, which bounds their memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return docs


#: Gives freed memory of the C library back to the system; None where there is no such call.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def release_memory() -> None:
    """Hand the memory that Arrow and numpy keep after a large batch back to the system, so that waiting Python workers stay small."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)

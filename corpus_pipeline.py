"""Prepare a corpus for training: filter, remove near copies, redact, mix, tokenize.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
has kept, and returns a DataFrame.  All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.llm import bpe, jaccard, mixing, quality, secrets
from cdcflow.llm.store import stored
from cdcflow.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of files that Spark wrote as a struct ``row``, with its ``position`` in the order of writing, from zero.

    Spark reads files back in another order, but their names begin with the
    number of the part that they hold.  The position tells rows apart that
    share an id, have none, or are equal.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    part = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("bigint")
    before = Window.orderBy(part, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").count().select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    files = stored(files, "file-starts")
    return rows.join(F.broadcast(files), "file").select("row", (F.col("before") + F.col("index")).alias("position"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    Each row is judged by its text alone, so equal texts share their fate.  A
    null or empty text has too few words and goes.
    """
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.statistics("text", model)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of texts that share four fifths of their shingles.

    Rows are told apart by their position, so one with a repeated id, or none,
    goes only if its own text is a copy.  Texts without a word are in no group
    and stay.
    """
    rows = numbered(docs)
    groups = jaccard.link_documents(rows.select(F.col("position").alias("doc_id"), "row.text"))
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("position")), "copies")
    return rows.join(copies, "position", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a sign.  All rows stay; a null text becomes empty."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into an order in which every stretch holds the target mix of sources.

    All rows stay.  Those without a source count as a source of their own, and
    equal rows follow each other in any order.
    """
    return mixing.placed(docs).orderBy("place", "turn").select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document; sorting by ``position`` gives the order of the mix.

    Every row has its own ids, repeated ones and those without an id too.  A
    null or empty text has none.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = numbered(docs).select("row.doc_id", "row.text", "position")
    return bpe.encode(rows, path, "position").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secret scans", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

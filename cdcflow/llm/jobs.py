"""Named jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import bpe, classifier, jaccard, mixing, personal, quality, search, secrets, token_file, tokens, urls
from cdcflow.llm.store import in_small_batches
from cdcflow.session import work_path
from cdcflow.sources.tables import read_table

#: Hosts and paths to allow or block; the longest that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether the fixed rules reject it, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    found = docs.select("doc_id", quality.statistics("text", model).alias("found"))
    counts = [f"found.{name}" for name in quality.COUNTS[:5]]
    return found.select("doc_id", *counts, "found.base_failed", "found.kept", "found.score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share four fifths of their five-word shingles."""
    return jaccard.link_documents(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain kinds' spans, and all spans."""
    docs = secrets.marked(read_table(spark, folder, "documents")).select("doc_id", "mark")
    found = secrets.with_spans(docs, secrets.find_secrets(read_table(spark, folder, "documents")))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    return found.select("doc_id", *map(number, secrets.BASE), F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of its sources, weighted by the roots of their sizes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "source", "place", "turn")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = bpe.encode(read_table(spark, folder, "documents"), path)
    text = bpe.decoded("ids", tokens.share_definition(ids, path))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2(text, 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = classifier.train(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", classifier.quality_score(model).alias("score")).withColumn("kept", F.col("score") >= 0.5)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token ids; what the files hold for each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = token_file.write_tokens(read_table(spark, folder, "documents"), path, work_path(spark, "tokens"), end=2)
    return token_file.read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain kinds' spans, and all spans."""
    found = in_small_batches(read_table(spark, folder, "documents")).select("doc_id", personal.spans("text").alias("spans"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.PLAIN))
    return found.select("doc_id", *map(number, personal.PLAIN), F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))

"""Rank documents for the texts of some items by the terms that they share.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
taken as a-z.  Each document's part in a score, the impact of a term, is a whole
number, and so is each term's weight; scores are therefore exact and do not
depend on the order of addition.

The items are a query set that is taken in blocks of bounded size.  For each
block, the documents are first written as an index of the block's vocabulary:
which of its terms a document holds, and how often.  Tiles of that index become
dense matrices of impacts, which a matrix product multiplies with the items'
weights.  Doubles hold whole numbers below 2**53 exactly, so weights are cut
into layers that keep every partial sum below it.  Each task keeps the best
documents of each item, ties in the order of their ids, and the few rows of all
tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.store import in_small_batches, stored
from cdcflow.llm.words import Run, runs

#: Items in a block, which bounds what is broadcast and the height of a score tile.
ITEMS = 1024
#: Terms and documents in a tile of impacts.
WIDTH, TOGETHER = 2048, 512
#: An impact is below this, so this many times WIDTH times the largest weight in a layer is below 2**53.
IMPACT = 1_000_000
LARGEST = 2**53 // (IMPACT * WIDTH)
#: Lengths count for a quarter, term frequencies level off by this factor.
FLAT, SLOPE = 12, 25

_BYTES = np.arange(256)
_TERM = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def _terms(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term, and the index of each text's first term (one more at the end)."""
    starts, ends = run.spans(_TERM[run.data])
    return run.hashes(starts, ends, lower=True), np.searchsorted(starts, run.offsets)


@dataclass
class Block:
    """Some items: their ids, the sorted hashes of their terms, and how often each item has each term."""

    ids: pa.Array
    terms: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: list[str | None]) -> Block:
        found = [np.concatenate([np.zeros(0, np.uint64), *(_terms(run)[0] for run in runs(pa.array([text], pa.string())))]) for text in texts]
        terms = np.unique(np.concatenate(found))
        times = np.stack([np.bincount(np.searchsorted(terms, item), minlength=len(terms)) for item in found])
        return cls(ids, terms, times)


def _blocks(items: DataFrame) -> Iterator[Block]:
    ids, texts, kind = [], [], items.select("item_id").limit(0).toArrow().schema.field(0).type
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == ITEMS:
            yield Block.of(pa.array(ids, kind), texts)
            ids, texts = [], []
    if ids:
        yield Block.of(pa.array(ids, kind), texts)


def _index(terms: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which terms of a block each document holds and how often; documents without any term are left out."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value
        for batch in batches:
            at = 0
            for run in runs(batch.column("text")):
                hashes, first = _terms(run)
                place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                fits = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                text = np.repeat(np.arange(len(run)), np.diff(first))
                pairs, times = np.unique(text[fits] * max(1, len(known)) + place[fits], return_counts=True)
                text, term = np.divmod(pairs, max(1, len(known)))
                ends = np.searchsorted(text, np.arange(len(run) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (term, times)]
                sizes = np.diff(first).astype(np.int64)
                rows = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(run)), pa.array(sizes), *lists], ["doc_id", "size", "terms", "times"])
                yield rows.filter(pa.array(sizes > 0))
                at += len(run)

    return index


def _holders(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents of a task hold each term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["term", "holders"])

    return add


def _weights(index: DataFrame, count: int, documents: int) -> np.ndarray:
    """The weight of each term: the rarer, the higher."""
    rows = index.select("terms").mapInArrow(_holders(count), "term int, holders bigint").groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = np.zeros(count, np.int64)
    for term, holders in rows.collect():  # one row per term of the block
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    return weights


def _layers(weights: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Cut items-by-terms weights into tiles that add up to them, none with a weight above LARGEST."""
    found, left = [], weights.copy()
    while left.any():
        part = np.minimum(left, LARGEST)
        found += [(k, part[:, k : k + WIDTH].astype(float)) for k in range(0, part.shape[1], WIDTH) if part[:, k : k + WIDTH].any()]
        left -= part
    return found


_FOUND = np.dtype([("item", np.int64), ("score", np.int64), ("unnamed", bool), ("doc", np.int64)])


def _first(found: np.ndarray, most: int) -> np.ndarray:
    """The best rows of each item; equal scores go by id, documents without an id last."""
    found = found[np.lexsort((found["doc"], found["unnamed"], -found["score"], found["item"]))]
    return found[np.arange(len(found)) - np.searchsorted(found["item"], found["item"]) < most]


def _scores(batch: pa.RecordBatch, layers: list[tuple[int, np.ndarray]], height: int, documents: int, total: int) -> np.ndarray:
    """Items by documents: the exact scores of a tile of the index."""
    size = batch.column("size").to_numpy()
    text = np.repeat(np.arange(len(size)), batch.column("terms").value_lengths().to_numpy())
    term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
    length = 100 - SLOPE + (SLOPE * size * documents) // total
    impact = (1000 * IMPACT * times) // (1000 * times + FLAT * length[text])
    scores = np.zeros((height, len(size)), np.int64)
    for column, weights in layers:
        inside = (term >= column) & (term < column + weights.shape[1])
        tile = np.zeros((len(size), weights.shape[1]))
        tile[text[inside], term[inside] - column] = impact[inside]
        scores += (weights @ tile.T).astype(np.int64)
    return scores


def _rank(block: Broadcast, layers: Broadcast, documents: int, total: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each item among those of a task."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = block.value
        found, least = np.zeros(0, _FOUND), np.ones(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                tile = batch.slice(at, TOGETHER)
                scores = _scores(tile, layers.value, len(ids), documents, total)
                if tile.num_rows > most:
                    least = np.maximum(least, np.partition(scores, -most, axis=1)[:, -most])
                item, place = np.nonzero(scores >= least[:, None])
                new = np.zeros(len(item), _FOUND)
                names = tile.column("doc_id")
                new["item"], new["score"] = item, scores[item, place]
                new["unnamed"] = names.is_null().to_numpy(zero_copy_only=False)[place]
                new["doc"] = names.fill_null(0).to_numpy()[place]
                found = _first(np.concatenate([found, new]), most)
                item, last, times = np.unique(found["item"][::-1], return_index=True, return_counts=True)
                full = times == most
                least[item[full]] = found["score"][::-1][last[full]]
        docs = pa.array(found["doc"], mask=found["unnamed"])
        columns = [pa.array(found["item"]), ids.take(pa.array(found["item"])), docs, pa.array(found["score"])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return rank


def _best(rows: DataFrame, most: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The documents that score highest for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (bigint) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Ranks count from 1; of equal scores the
    smaller ``doc_id`` comes first, a missing one last.  Documents that share no
    term with an item are not among its results, so a null or empty text on
    either side gives no row.  Every row counts by itself, also where rows
    repeat; items that share an id are each ranked.
    """
    docs, found = in_small_batches(docs).select("doc_id", "text"), []
    share = docs.sparkSession.sparkContext.broadcast
    for number, block in enumerate(_blocks(items)):
        index = stored(docs.mapInArrow(_index(share(block.terms)), "doc_id bigint, size bigint, terms array<int>, times array<int>"), "term-index")
        documents, total = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        layers = _layers(block.times * _weights(index, len(block.terms), documents))
        kind = items.schema["item_id"].dataType.simpleString()
        rows = index.mapInArrow(_rank(share(block.ids), share(layers), documents, total, most), f"item bigint, item_id {kind}, doc_id bigint, score bigint")
        # Ranked by groups of tasks first, so that no task receives the rows of all tasks.
        rows = _best(rows.withColumn("part", F.spark_partition_id() % 64), most, "item", "part").drop("rank", "part")
        found.append(_best(rows.withColumn("item", F.col("item") + number * ITEMS), most, "item").select("item_id", "rank", "doc_id", "score"))
    none = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.union, found) if found else none

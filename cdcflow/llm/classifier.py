"""A quality classifier trained by two views that teach each other.

One view sees only what a text is made of (pairs of bytes, capitals, marks),
the other only what is known about its page (source, language, length).  Each
starts from the same few labelled documents.  In every round each view labels
the unlabelled documents that it is surest about and hands them to the other,
which so learns from cases that it could not have judged itself.  At the end
both are calibrated on labelled documents that no round has used, and their
calibrated scores are combined into one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.store import in_small_batches, stored
from cdcflow.llm.words import mix, runs

BINS, META_BINS = 256, 64
#: The least score that counts as sure; scores are counted up to TOP, FINE steps to one.
SURE, TOP, FINE = 2.2, 40, 200
_PAIRS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64)
#: The rows that each view sees, in the same order.
Views = tuple[np.ndarray, np.ndarray]


def content_features(column: pa.Array) -> np.ndarray:
    """Shares of hashed byte pairs, and how uneven they are, for each text."""
    found = [np.zeros((0, BINS + 4))]
    for run in runs(column):
        data, size = run.data, np.maximum(np.diff(run.offsets), 1)[:, None]
        text = np.repeat(np.arange(len(run)), np.diff(run.offsets))
        pairs = _PAIRS[(data[:-1].astype(np.int64) << 8) | data[1:]] if len(data) else np.zeros(0, np.int64)
        shares = np.bincount(text[1:] * BINS + pairs, minlength=len(run) * BINS).reshape(len(run), BINS) / size
        upper = run.count((data >= 65) & (data <= 90))[:, None] / size
        marks = run.count((data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 127))[:, None] / size
        found.append(np.hstack([np.sqrt(shares), (shares**2).sum(axis=1, keepdims=True) ** 0.5, shares.max(axis=1, keepdims=True), upper, marks]))
    return np.concatenate(found)


def page_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Hashed source and language, and the length on a logarithmic scale."""
    size = np.log1p(np.maximum(pc.fill_null(n_chars, 0).to_numpy(zero_copy_only=False), 0))[:, None]
    places = []
    for k, column in enumerate((source, lang)):
        coded = pc.fill_null(column.cast(pa.string()), "").dictionary_encode()
        bins = np.array([zlib.crc32(name.encode(), k) % META_BINS for name in coded.dictionary.to_pylist()], np.int64)
        places.append(np.eye(META_BINS)[bins[coded.indices.to_numpy()]] if len(bins) else np.zeros((len(column), META_BINS)))
    return np.hstack([*places, size, size**2])


@dataclass
class Linear:
    """A logistic regression on standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights[1:] + self.weights[0]


def fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 3.0, steps: int = 8) -> Linear:
    """Fit by Newton's method; the ridge keeps weights finite where classes are apart."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    full = np.hstack([np.ones((len(rows), 1)), (rows - mean) / scale])
    weights, penalty = np.zeros(full.shape[1]), np.full(full.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(full @ weights, -30, 30)))
        slope = full.T @ (labels - chance) - penalty * weights
        curve = (full * (chance * (1 - chance) + 1e-6)[:, None]).T @ full + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return Linear(mean, scale, weights)


@dataclass
class Model:
    """Both views and how their scores combine; without views, one score for all."""

    views: tuple[Linear, Linear] | None
    joint: Linear | None
    constant: float = 1.0

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        if not self.views:
            return np.full(len(content), self.constant)
        both = np.stack([view.score(rows) for view, rows in zip(self.views, (content, page))], axis=1)
        return 1 / (1 + np.exp(-np.clip(self.joint.score(both), -30, 30)))


def _taught(views: Views, history: list, k: int) -> np.ndarray:
    """What the other view has taught view ``k`` about each row: 1, 0, or -1 for nothing yet."""
    labels = np.full(len(views[k]), -1)
    for models, limits in history:
        scores, (low, high) = models[1 - k].score(views[1 - k]), limits[1 - k]
        still = labels == -1
        labels[still & (scores < low)] = 0
        labels[still & (scores >= high)] = 1
    return labels


def _spread(views: Views, history: list, models: list[Linear]) -> np.ndarray:
    """How the scores of each view are spread over the rows that it can still teach the other."""
    found = []
    for k, model in enumerate(models):
        scores = model.score(views[k])[_taught(views, history, 1 - k) == -1]
        found.append(np.bincount(np.clip((scores + TOP) * FINE, 0, 2 * TOP * FINE - 1).astype(int), minlength=2 * TOP * FINE))
    return np.concatenate(found).astype(float)


def _limits(counts: np.ndarray, low: int, high: int) -> tuple[float, float]:
    """The scores below and above which a view hands over so many rows, if it is sure about them."""
    below = np.searchsorted(np.cumsum(counts), low) + 1
    above = len(counts) - 1 - np.searchsorted(np.cumsum(counts[::-1]), high)
    return (min(-SURE, below / FINE - TOP) if low else -np.inf), (max(SURE, above / FINE - TOP) if high else np.inf)


def _slopes(views: Views, labels: list[np.ndarray], models: list[Linear]) -> np.ndarray:
    """The sums over labelled rows that a step of Newton's method needs, for each view."""
    found = []
    for rows, mine, model in zip(views, labels, models):
        rows, mine = rows[mine >= 0], mine[mine >= 0]
        full = np.hstack([np.ones((len(rows), 1)), (rows - model.mean) / model.scale])
        chance = 1 / (1 + np.exp(-np.clip(full @ model.weights, -30, 30)))
        found += [full.T @ (mine - chance), ((full * (chance * (1 - chance) + 1e-6)[:, None]).T @ full).ravel()]
    return np.concatenate(found)


def _stepped(sums: np.ndarray, models: list[Linear], ridge: float = 3.0) -> list[Linear]:
    found = []
    for model in models:
        n = len(model.weights)
        slope, curve, sums = sums[:n], sums[n : n + n * n].reshape(n, n), sums[n + n * n :]
        penalty = np.r_[1e-3, np.full(n - 1, ridge)]
        found.append(Linear(model.mean, model.scale, model.weights + np.linalg.solve(curve + np.diag(penalty), slope - penalty * model.weights)))
    return found


def teach(views: Views, labels: np.ndarray, total: Callable[[Callable[[Views], np.ndarray]], np.ndarray], rounds: int = 4, handed: float = 0.05, steps: int = 8) -> Model:
    """Train on labelled rows of both views and on sums over all unlabelled rows.

    ``total`` applies a function to the unlabelled rows, in parts of any size,
    and adds up what it returns.  A third of the labelled rows is set aside
    for calibration.  In each round a view hands the other ``handed`` of the
    unlabelled rows, in the proportion of the classes.
    """
    if len(np.unique(labels)) < 2 or min(np.bincount(labels)) < 6:
        return Model(None, None, float(labels.mean() >= 0.5) if len(labels) else 1.0)
    aside = np.arange(len(labels)) % 3 == 0
    base, known = tuple(rows[~aside] for rows in views), labels[~aside]
    share, size, history = known.mean(), None, []
    models = [fit(rows, known) for rows in base]
    for _ in range(rounds):
        counts = np.split(total(partial(_spread, history=history, models=models)), 2)
        size = counts[0].sum() if size is None else size
        some = int(handed * size)
        history = [*history, (models, [_limits(found, int(some * (1 - share)), int(some * share)) for found in counts])]
        for _ in range(steps):
            before = models
            sums = total(lambda rows: _slopes(rows, [_taught(rows, history, k) for k in (0, 1)], before))
            models = _stepped(sums + _slopes(base, [known, known], before), before)
            if max(np.abs(new.weights - old.weights).max() for new, old in zip(models, before)) < 1e-2:
                break
    both = np.stack([model.score(rows[aside]) for model, rows in zip(models, views)], axis=1)
    return Model(tuple(models), fit(both, labels[aside], ridge=1.0))


def co_train(views: Views, labels: np.ndarray, rounds: int = 4, handed: float = 0.05) -> Model:
    """Train on rows of both views in memory; labels are 1, 0, or -1 where unknown."""
    known, others = (tuple(rows[mask] for rows in views) for mask in (labels >= 0, labels == -1))
    return teach(known, labels[labels >= 0], lambda task: task(others), rounds, handed)


def features(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> DataFrame:
    """What both views see of each document, and its ``label``: 1, 0, or -1 where unknown.

    Of the labelled documents a bounded sample is taken, by a hash of their
    id; all others are there.
    """
    lot = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
    last = known.select(lot.alias("lot")).orderBy("lot").limit(max_labelled).agg(F.max("lot")).first()[0]
    known = known.withColumn("label", F.when(lot <= F.lit(last).cast("bigint"), F.col("label")).otherwise(-2))

    @F.arrow_udf("array<float>")
    def content(text: pa.Array) -> pa.Array:
        rows = content_features(text).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))

    seen = in_small_batches(docs).select("doc_id", "source", "lang", F.col("n_chars").cast("bigint").alias("n_chars"), content("text").alias("content"))
    return seen.join(known, "doc_id", "left").withColumn("label", F.coalesce("label", F.lit(-1))).where("label >= -1").drop("doc_id")


def _views(rows: pa.RecordBatch) -> Views:
    seen = rows.column("content").flatten().to_numpy().reshape(len(rows), BINS + 4).astype(float)
    return seen, page_features(rows.column("source"), rows.column("lang"), rows.column("n_chars"))


def _sums(task: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up what a function returns for the batches of a part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                found = task(batch) if found is None else found + task(batch)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

    return add


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 6_000) -> Model:
    """Co-train on a bounded sample of the labelled documents and on all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The unlabelled
    documents stay on the executors, which send only sums.
    """
    rows = stored(features(docs, labels, max_labelled), "features")
    known = rows.where("label >= 0").toArrow().combine_chunks().to_batches()
    others = rows.where("label = -1")

    def total(task: Callable[[Views], np.ndarray]) -> np.ndarray:
        parts = others.mapInArrow(_sums(lambda batch: task(_views(batch))), "sums binary").repartition(8)
        parts = parts.mapInArrow(_sums(lambda batch: sum(np.frombuffer(part) for part in batch.column("sums").to_pylist())), "sums binary")
        none = np.zeros((0, BINS + 4)), np.zeros((0, 2 * META_BINS + 2))
        return task(none) + sum(np.frombuffer(row["sums"]) for row in parts.collect())

    return teach(_views(known[0]), known[0].column("label").to_numpy(), total) if known else Model(None, None)


def quality_score(model: Model, text: Column | str = "text", source: Column | str = "source", lang: Column | str = "lang", n_chars: Column | str = "n_chars") -> Column:
    """The chance, from 0 to 1, that a document is good; nulls count as empty or zero."""

    @F.arrow_udf("double")
    def score(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array(model.score(content_features(text), page_features(source, lang, n_chars)))

    return score(text, source, lang, n_chars)

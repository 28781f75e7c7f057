"""Quality rules: counts over each whole text, and boosted trees that judge them.

Two fixed rules reject a text at once: fewer than ten words, or more than a
fifth of the words in five-word windows that the text repeats.  All other
texts are judged by trees trained on labelled documents, in which more
repetition, symbols, capitals or exclamation marks can only lower the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import trees
from cdcflow.llm.store import in_small_batches, release_memory
from cdcflow.llm.words import WINDOW, Run, runs, windows, words

#: What is counted in each text; the first five are the published statistics.
COUNTS = (
    "n_words",  # runs of characters other than ASCII white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in five-word windows found more than once
    "n_lines",  # lines with a word
    "n_upper",  # A-Z
    "n_marks",  # exclamation marks
    "n_digits",  # 0-9
    "n_same_words",  # words that equal the word before them
)
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

#: How each feature may move the score: -1 only down as it grows, 0 freely.
FEATURES = {
    "repeated words": -1,
    "same words in a row": -1,
    "repeated lines": -1,
    "symbols": -1,
    "capitals": -1,
    "exclamation marks": -1,
    "digits": 0,
    "word length": 0,
    "words a line": 0,
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated(shingles: np.ndarray) -> int:
    """How many words stand in windows that occur more than once."""
    found = np.sort(shingles)
    if not (found[1:] == found[:-1]).any():
        return 0
    _, kind, times = np.unique(shingles, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kind] > 1)
    change = np.zeros(len(shingles) + WINDOW, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def count(run: Run) -> np.ndarray:
    """One row per text with the numbers that COUNTS lists."""
    data = run.data
    starts, ends, first = words(run)
    hashes = run.hashes(starts, ends)
    shingles = windows(hashes)
    bounds = list(zip(first[:-1].tolist(), first[1:].tolist()))
    repeated = [_repeated(shingles[a : b - WINDOW + 1]) if b - a > WINDOW else 0 for a, b in bounds]
    inside = np.zeros(len(data) + 1, np.int64)
    same = np.zeros(len(hashes) + 1, np.int64)
    same[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) else 0
    in_text = [int(same[b] - same[a + 1]) if b > a else 0 for a, b in bounds]

    line_starts, line_ends = run.spans(data != 10)
    inside[1 + starts] = 1
    inside = np.cumsum(inside)
    worded = inside[line_ends] > inside[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    text = np.searchsorted(run.offsets, line_starts, side="right") - 1
    lines = np.stack([text.astype(np.uint64), run.hashes(line_starts, line_ends)], axis=1)
    order = np.lexsort((lines[:, 1], lines[:, 0]))
    again = (lines[order][1:] == lines[order][:-1]).all(axis=1)

    part = (data & 0xC0) == 0x80
    space = (data == 32) | ((data >= 9) & (data <= 13))
    return np.stack(
        [
            np.diff(first),
            run.count(~part & ~space),
            run.count(_SYMBOLS[data]),
            np.bincount(text[order][1:][again], minlength=len(run)),
            np.array(repeated, np.int64),
            np.bincount(text, minlength=len(run)),
            run.count((data >= 65) & (data <= 90)),
            run.count(data == 33),
            run.count((data >= 48) & (data <= 57)),
            np.array(in_text, np.int64),
        ],
        axis=1,
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and averages of the counts, in the order of FEATURES."""
    n_words, chars, symbols, dup_lines, repeated, n_lines, upper, marks, digits, same = counts.astype(float).T
    by_word, by_char, by_line = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(n_lines, 1)
    return np.stack(
        [repeated / by_word, same / by_word, dup_lines / by_line, symbols / by_char, upper / by_char, marks / by_char, digits / by_char, chars / by_word, n_words / by_line],
        axis=1,
    )


def statistics(text: Column | str, model: trees.Trees | None = None) -> Column:
    """A struct with the counts of a text, ``base_failed``, ``score`` and ``kept``.

    A null text counts as empty: all its counts are zero and it fails the
    fixed rules.  Without a model, the fixed rules alone decide.
    """
    fields = ", ".join(f"{name} bigint" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"

    @F.arrow_udf(fields)
    def judge(column: pa.Array) -> pa.Array:
        counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(count, runs(column))])
        release_memory()
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        score = model.score(features(counts)) if model else np.zeros(len(counts))
        columns = [*counts.T, failed, score, ~failed & (score >= 0)]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*COUNTS, "base_failed", "score", "kept"])

    return judge(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> trees.Trees:
    """Fit the trees on at most ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are left out.  Without labels the model keeps every text.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = in_small_batches(docs).select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", statistics("text").alias("found"))
    rows = rows.where("not found.base_failed").select("label", *(f"found.{name}" for name in COUNTS)).toPandas()
    return trees.fit(features(rows[list(COUNTS)].to_numpy()), rows["label"].to_numpy(), np.array([*FEATURES.values()]))

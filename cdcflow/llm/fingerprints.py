"""Fingerprints whose likeness follows the edit distance of texts.

Each text is read by a random walk: at every step the character under the
reader is written out, and the reader then moves on or stays, as a random bit
for that step and character says.  All texts share the same bits.  After an
insertion or deletion two readers soon fall into step again, so texts a few
edits apart write nearly the same characters at the same steps: their edit
distance has become a Hamming distance.

A fingerprint samples the walk at fixed steps, as many in each doubling of the
length, so texts of any length are read to their end and compared evenly.
Each sampled character becomes one hexadecimal digit, or a dot where the text
has ended.  Near copies are found
by bands of digits and then verified by the likeness of whole fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.components import components
from cdcflow.llm.store import stored
from cdcflow.llm.words import mix

#: Digits for each doubling of the number of steps; the first doubling has the steps below FIRST.
SAMPLES, FIRST = 32, 32
#: Characters that a task walks together, which bounds memory.
TOGETHER = 1 << 21
BANDS, WIDTH = 12, 8
_CODES = 64


def _steps(level: int) -> np.ndarray:
    """The sampled steps of a doubling, in order."""
    low, high = (0, FIRST) if level == 0 else (FIRST << level - 1, FIRST << level)
    drawn = mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(1000 * level + 1))
    width = (high - low) // SAMPLES
    return low + np.arange(SAMPLES) * width + (drawn % np.uint64(width)).astype(np.int64)


def _moves() -> np.ndarray:
    """For each of 4,096 steps, which characters let the reader move on; the end mark never does.

    Steps beyond these use them again.
    """
    steps = np.arange(4096 * _CODES, dtype=np.uint64)
    moves = (mix(steps + np.uint64(1 << 40)) >> np.uint64(63)).astype(np.int32).reshape(4096, _CODES)
    moves[:, 0] = 0
    return moves


_MOVES = _moves()
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)[(mix(np.arange(_CODES, dtype=np.uint64) + np.uint64(7)) & np.uint64(15)).astype(np.int64)]
_DIGITS = np.where(np.arange(_CODES) == 0, ord("."), _DIGITS).astype(np.uint8)


def _walk(texts: list[str]) -> list[str]:
    """The fingerprints of some texts, all walked side by side."""
    sizes = np.array([len(text) for text in texts])
    order = np.argsort(-sizes, kind="stable")
    points = np.frombuffer("\0".join([texts[k] for k in order] + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = (1 + mix(points.astype(np.uint64)) % np.uint64(_CODES - 1)).astype(np.uint8)
    ends = np.cumsum(sizes[order] + 1) - 1
    codes[ends] = 0
    at, ends = (ends - sizes[order]).astype(np.int64), ends.astype(np.int64)
    digits = [[] for _ in texts]
    step, level, active = 0, 0, int((sizes > 0).sum())
    while active:
        wanted = _steps(level)
        seen = np.zeros((SAMPLES, active), np.uint8)
        now = at[:active]
        for k, until in enumerate(wanted.tolist() + [FIRST << level]):
            while step < until:
                now += _MOVES[step & 4095].take(codes.take(now))
                step += 1
            if k < SAMPLES:
                seen[k] = codes.take(now)
        for k, row in enumerate(_DIGITS[seen.T]):
            digits[k].append(row.tobytes())
        level += 1
        going = np.flatnonzero(now < ends[:active])
        active = int(going[-1]) + 1 if len(going) else 0
    found = [""] * len(texts)
    for k, parts in zip(order.tolist(), digits):
        whole = b"".join(parts).decode()
        found[k] = whole[: -(-len(whole.rstrip(".")) // SAMPLES) * SAMPLES]
    return found


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, 32 digits for each doubling of its length; none for a null or empty text."""

    @F.arrow_udf("string")
    def walked(column: pa.Array) -> pa.Array:
        column = pc.fill_null(column, "")
        # Texts of like length are walked together, so that few steps serve a single text.
        order = pc.sort_indices(pc.utf8_length(column))
        texts, found, at = column.take(order).to_pylist(), [], 0
        sizes = np.cumsum([0, *map(len, texts)])
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + TOGETHER, side="right")) - 1)
            found += _walk(texts[at:to])
            at = to
        return pa.array(found, pa.string()).take(pa.array(np.argsort(order.to_numpy())))

    return walked(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of the walk on which two fingerprints agree, from 0 to 1.

    Each doubling counts by its length, and only up to the end of the longer
    text.  Two empty fingerprints are alike.
    """

    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([alike(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return share(left, right)


def alike(left: str, right: str) -> float:
    if left == right:
        return 1.0
    size = max(len(left), len(right))
    x, y = (np.frombuffer(side.ljust(size, ".").encode(), np.uint8) for side in (left, right))
    weight = np.repeat(np.maximum(1.0, 2.0 ** np.arange(-1, size // SAMPLES - 1)), SAMPLES) * ((x != 46) | (y != 46))
    return float(weight[x == y].sum() / weight.sum())


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents by fingerprints that are alike.

    ``prints`` has ``doc_id`` and ``fingerprint``.  Each band takes sampled
    digits from the two longest doublings that all near copies share; documents
    with an equal band are compared with the first of them, and joined if their
    likeness is ``least`` or more; those of a band that are still in different
    groups are then compared with each other.  Returns ``doc_id`` and ``copy_of``, the
    smallest id of the group, for documents in groups of two or more.  Rows
    without an id or with an empty fingerprint take no part.
    """
    known = prints.where("doc_id is not null and fingerprint <> ''").select(F.col("doc_id").alias("id"), "fingerprint")
    firsts = stored(known.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    levels = F.length("fingerprint") / SAMPLES
    picks = mix(np.arange(BANDS * WIDTH, dtype=np.uint64)) % np.uint64(SAMPLES)
    bands = []
    for back in (1, 2):
        start = ((levels - back) * SAMPLES).cast("int")
        for k in range(BANDS):
            digits = [F.substring(F.col("fingerprint"), start + int(p) + 1, F.lit(1)) for p in picks[k * WIDTH : (k + 1) * WIDTH]]
            bands.append(F.when(start >= 0, F.xxhash64(F.lit(k), levels - back, *digits)))
    members = stored(firsts.select("id", F.explode(F.array_compact(F.array(*bands))).alias("band")), "bands")
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(firsts, "id").join(firsts.toDF("other", "hub"), "hub")
        return stored(both.where(likeness("fingerprint", "other") >= least).select(F.col("id").alias("a"), F.col("hub").alias("b")), "links")

    tried = stored(members.join(hubs, "band").where("id <> hub").select("hub", "id").distinct(), "pairs")
    links = linked(tried)
    groups = members.join(components(links), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = groups.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(groups.join(split.select("band"), "band", "left_semi"), "open-bands")
    pairs = apart.join(apart.toDF("band", "hub", "other"), "band").where("hub < id and component <> other").select("hub", "id").distinct()
    links = links.union(linked(pairs.join(tried, ["hub", "id"], "left_anti")))
    equal = known.join(firsts.toDF("fingerprint", "first"), "fingerprint").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return components(links.union(equal)).toDF("doc_id", "copy_of")

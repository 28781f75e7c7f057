"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch of at least ``SHORTEST`` words and three periods in which
words one period apart are equal; it ends where a neighbouring word would break
the period, and no smaller period fits it.

In a run of period q, at least max(SHORTEST - q, 2 * q) words from its start on
equal those q words further.  So periods are searched in bands that double: for
periods up to some width, every run begins with as many words in a row that
occur again one period later.  Because these word groups are no shorter than
the period, their next occurrence is never nearer than that.  Each group is
therefore paired only with its next occurrence in the same text, and pairs
whose distance lies in the band are seeds.  A seed is extended along its
distance in both directions, word by word; seeds that an earlier extension at
the same distance has covered are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.llm.words import Run, mix, runs, windows, words

SHORTEST, TIMES = 24, 3
#: Periods up to this form the first band; their runs repeat as many words.
BAND = 16

RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _equal(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches of the same size have in common from their start on."""
    at, size = 0, 32
    while at < len(left):
        differ = np.flatnonzero(left[at : at + size] != right[at : at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return len(left)


def _seeds(groups: np.ndarray, fits: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose word group occurs next in the same text at a distance above low, up to high.

    Of neighbouring positions with one distance, only the first is returned.
    """
    at = np.flatnonzero(fits)
    order = at[np.argsort(groups[at], kind="stable")]
    distance = order[1:] - order[:-1]
    good = (groups[order[1:]] == groups[order[:-1]]) & (text[order[1:]] == text[order[:-1]]) & (distance > low) & (distance <= high)
    place, distance = order[:-1][good], distance[good]
    order = np.argsort(place)
    place, distance = place[order], distance[order]
    first = np.ones(len(place), bool)
    first[1:] = (np.diff(place) != 1) | (np.diff(distance) != 0)
    return place[first], distance[first]


def periodic_runs(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in some texts, by start and then period.

    ``hashes`` are the words of all texts one after the other, ``first`` says
    where each text begins (and, at the end, where the last one ends).
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    room = first[1:][text] - np.arange(len(hashes))  # words from here to the end of the text
    found, low, high = [], 0, BAND
    groups = windows(hashes, high)
    longest = int(sizes.max(initial=0))
    while longest >= max(SHORTEST, TIMES * (low + 1)):
        fits = (room[: len(groups)] >= high) & (sizes[text[: len(groups)]] >= TIMES * (low + 1))
        covered: dict[int, int] = {}
        for at, period in zip(*(x.tolist() for x in _seeds(groups, fits, text, low, high))):
            if at < covered.get(period, 0):
                continue
            begin, end = int(first[text[at]]), int(first[text[at] + 1])
            start = at - _equal(hashes[begin:at][::-1], hashes[begin + period : at + period][::-1])
            covered[period] = at + _equal(hashes[at : end - period], hashes[at + period : end])
            if covered[period] + period - start >= max(SHORTEST, TIMES * period):
                found.append((start, covered[period] + period - start, period))
        groups = mix(groups[: max(0, len(groups) - high)] * np.uint64(3) + mix(groups[high:]))
        low, high = high, 2 * high
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(run: Run) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """The runs of each text, and its words without those after a run's first period, one space apart.

    Every text ends with a space.
    """
    starts, ends, first = words(run)
    found = periodic_runs(run.hashes(starts, ends), first)
    change = np.zeros(len(starts) + 1, np.int64)
    by_text: list[list[tuple[int, int, int]]] = [[] for _ in range(len(run))]
    owner = np.searchsorted(first, [start for start, _, _ in found], side="right") - 1
    for k, (start, length, period) in zip(owner.tolist(), found):
        change[start + period] += 1
        change[start + length] -= 1
        by_text[k].append((start - int(first[k]), length, period))
    kept = np.cumsum(change[:-1]) == 0
    edges = np.zeros(len(run.data) + 1, np.int64)
    edges[starts[kept]] += 1
    edges[ends[kept] + 1] -= 1  # the character after a word goes along, as the space between words
    inside = np.cumsum(edges[:-1]) > 0
    data = run.data.copy()
    data[ends] = 32
    sizes = run.count(inside)
    whole, at = data[inside].tobytes(), np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return by_text, [whole[a : max(a, b - 1)].decode() for a, b in zip(at, at[1:])]


def collapse(text: Column | str) -> Column:
    """A struct with the periodic ``runs`` of a text, the ``strongest`` of them, and the ``text`` left of it.

    ``runs`` are structs of start (word number from 0), length and period, by
    start and then period.  The strongest has the greatest ratio of length to
    period, of equal ones the first; it is null where there is no run.  The text
    left over holds every word that no run contains after its first period,
    one space apart.  Words are parted by ASCII white space.  A null text counts
    as empty.
    """

    @F.arrow_udf(f"runs array<{RUN}>, strongest {RUN}, text string")
    def collapse(column: pa.Array) -> pa.Array:
        found: list[list[tuple[int, int, int]]] = []
        texts: list[str] = []
        for run in runs(pc.binary_join_element_wise(pc.fill_null(column, ""), "", " ")):
            new, left = _collapsed(run)
            found += new
            texts += left
        as_row = lambda run: dict(zip(("start", "length", "period"), run))
        best = [max(some, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2])) if some else None for some in found]
        columns = [
            pa.array([[as_row(run) for run in some] for some in found], pa.list_(_RUN)),
            pa.array([run and as_row(run) for run in best], _RUN),
            pa.array(texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["runs", "strongest", "text"])

    return collapse(text)

"""Words, lines and word windows of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays and are handled as one run of UTF-8 bytes,
so that the cost per word is a few array operations instead of a Python call.
Words are runs of characters other than ASCII white space.  Hashes are 64-bit;
equal spans have equal hashes, and different ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds memory.
RUN_BYTES = 1 << 19

WINDOW = 5


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_STEP = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_KEYS = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_STEP))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Run:
    """Some consecutive texts: their bytes, and where each text starts and the last ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes, none crossing into the next text."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of the bytes of each span, with A-Z taken as a-z if asked."""
        up, down = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_KEYS[_LOWER] if lower else _KEYS)[self.data] * up[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


def runs(column: pa.Array) -> Iterator[Run]:
    """Cut an Arrow string array into runs of texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + RUN_BYTES, side="right")) - 1)
        yield Run(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to


def words(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each text's first word (one more at the end)."""
    starts, ends = run.spans(~_SPACE[run.data])
    return starts, ends, np.searchsorted(starts, run.offsets)


def windows(hashes: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """A hash of the words from each word on, as many as the width; the last words start none."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * np.uint64(pow(_STEP, k + 1, 1 << 64))
    return mix(total)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of hashed five-word shingles of each text, A-Z taken as a-z.

    A text of one to four words has one shingle, all its words; a text without
    words has none.
    """
    for run in runs(column):
        starts, ends, first = words(run)
        hashes = run.hashes(starts, ends, lower=True)
        shingles = windows(hashes)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= WINDOW:
                found = np.sort(shingles[a : b - WINDOW + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield windows(hashes[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)

"""Token ids of many words at once, for byte-pair tokenizers described by a definition file.

Two libraries share the work.  Words of plain Latin letters go to one that
merges by rank and takes a whole list of words in one call: each word ends with
a mark, and the marks in the result tell where one word's ids end.  All other
words go to the tokenizer that the definition describes.  The ids are the same.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Ends a word; words that hold it are not plain.
_END = "\x01"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words handed over in one call, which bounds memory.
TOGETHER = 100_000


def share_definition(docs: DataFrame, path: str) -> Broadcast:
    """Send the definition in a tokenizer's file, which only the driver needs to see, to the executors."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


@lru_cache(2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer that a definition describes, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


@lru_cache(2)
def id_type(definition: str) -> np.dtype:
    """The smallest integers that hold all ids of a tokenizer."""
    return np.dtype("<u2" if max(tokenizer(definition).get_vocab().values(), default=0) < 1 << 16 else "<u4")


@lru_cache(2)
def vocabulary(definition: str) -> pa.Array:
    """The bytes of each token id of a byte-level tokenizer.

    Its vocabulary spells bytes as characters: printable Latin-1 characters
    stand for themselves, all other bytes in turn for those from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}
    made = tokenizer(definition)
    spelling = (made.id_to_token(i) or "" for i in range(max(made.get_vocab().values(), default=-1) + 1))
    pieces = [bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode() for piece in spelling]
    return pa.array(pieces, pa.large_binary())


@dataclass(frozen=True)
class ByRank:
    """The merging of a definition by rank, the words it serves, and what tells that a word has ended."""

    encoding: tiktoken.Encoding
    plain: str
    lower: bool
    last: np.ndarray  # by id: whether the token ends a word
    mark: int  # the id that stands for the mark alone, or -1 where it is part of a word's last token


@lru_cache(2)
def by_rank(definition: str) -> ByRank | None:
    """None for definitions whose merges are not in the order of their ids, which this way of merging needs."""
    model = json.loads(definition)["model"]
    vocab, suffix = model["vocab"], (model.get("end_of_word_suffix") or "").encode()
    merged = [vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        return None
    pieces, end = vocabulary(definition).to_pylist(), _END.encode()
    ranks = {pieces[i].removesuffix(suffix) + end if suffix and pieces[i].endswith(suffix) else pieces[i]: i for i in vocab.values()}
    last = np.zeros(len(pieces), bool)
    if suffix:
        last[[i for piece, i in ranks.items() if piece.endswith(end) and len(piece) > 1]] = True
        pattern, plain, mark = f"[^{_END}]+{_END}", f"^[{_LETTERS}]+$", -1
    else:
        last[ranks[end]] = True
        pattern = rf"""{_END}|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}{_END}]+|\s+(?!\S)|\s+"""
        plain, mark = f"^[ \\n]?[{_LETTERS}0-9!-/:;=?@_]+$", ranks[end]
    return ByRank(tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), plain, bool(suffix), last, mark)


def _fast(way: ByRank, words: pa.Array, kind: np.dtype) -> pa.Array:
    parts = []
    for at in range(0, len(words), TOGETHER):
        some = pc.binary_join_element_wise(words.slice(at, TOGETHER), "", _END)
        text = "".join((pc.utf8_lower(some) if way.lower else some).to_pylist())
        ids = way.encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.flatnonzero(way.last[ids])
        if way.mark >= 0:
            ids, ends = ids[ids != way.mark], ends - np.arange(1, len(ends) + 1)
        offsets = np.concatenate([[0], (ends + 1) * kind.itemsize]).astype(np.int64)
        parts.append(pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.large_binary())


def encode_words(definition: str, words: pa.Array) -> pa.Array:
    """The ids of each word, little-endian integers of ``id_type`` one after the other."""
    way, kind = by_rank(definition), id_type(definition)
    plain = pc.match_substring_regex(words, way.plain) if way else pa.array(np.zeros(len(words), bool))
    slow = words.filter(pc.invert(plain)).to_pylist()
    slow = [np.array(found.ids, kind).tobytes() for found in tokenizer(definition).encode_batch(slow, add_special_tokens=False)]
    found = pa.concat_arrays([pa.array(slow, pa.large_binary()), *([_fast(way, words.filter(plain), kind)] if way else [])])
    fast = plain.to_numpy(zero_copy_only=False)
    place = np.where(fast, len(slow) + np.cumsum(fast) - 1, np.cumsum(~fast) - 1)
    return found.take(pa.array(place))


def put_together(starts: np.ndarray, codes: pa.Array, kind: np.dtype) -> pa.ListArray:
    """The ids of each text: those of its words, one after the other.

    ``starts`` numbers the first word of each text, and one more at the end.
    """
    _, ends, data = codes.buffers()
    ends = np.frombuffer(ends, np.int64)[starts + codes.offset] // kind.itemsize if len(codes) else np.zeros(len(starts), np.int64)
    ids = np.frombuffer(data or b"", np.uint8)[: int(ends[-1]) * kind.itemsize].view(kind).astype(np.int32)
    return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

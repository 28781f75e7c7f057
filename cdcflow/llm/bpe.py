"""Encode documents with a byte-level BPE tokenizer, and decode them again.

BPE never merges across words, so a text's ids are those of its words put
together, and each distinct word needs to be encoded only once:

* the words that are common in a bounded sample of documents are encoded
  first and sent to every executor (``COMMON`` words at most);
* all other words of a document are numbered in the order in which it first
  holds them, brought together by word, and encoded once each.

Texts themselves are not moved: each becomes the positions of its words in the
list of common words, with the numbers of its other words in between.  Ids then
take the places that these name.

The sample decides only which way a word takes, never its ids.  Decoding looks
up the piece of each id in the tokenizer's vocabulary, a table of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.store import in_small_batches, release_memory
from cdcflow.llm.tokens import encode_words, id_type, put_together, share_definition, vocabulary

COMMON, SAMPLED = 1_000_000, 20_000

_SPACES = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
#: White space that follows white space or ends a text.
_UNEVEN, _BEFORE_WORD = f"{_SPACES}{_SPACES}|{_SPACES}\\z", re.compile(r"(?= \S)")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Cut texts into words that a byte-level BPE encodes one by one.

    A piece stands for itself and the space before it, unless it begins with a
    line feed, or with a unit separator, as the first piece of a text does,
    which has no space before it.  ``spelled`` gives the characters of pieces.
    """
    marked = pc.binary_join_element_wise("\x1f", pc.replace_substring(texts, "\n", " \n"), "")
    pieces = pc.split_pattern(marked, " ")
    uneven = np.flatnonzero(pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False))
    if not len(uneven):
        return pieces
    others = [_BEFORE_WORD.split(text) for text in texts.take(pa.array(uneven)).to_pylist()]
    others = pa.array([["\x1f" + first, *(word[1:] for word in rest)] for first, *rest in others], pieces.type)
    place = np.arange(len(texts))
    place[uneven] = len(texts) + np.arange(len(uneven))
    return pa.concat_arrays([pieces, others]).take(pa.array(place))


def spelled(pieces: pa.Array) -> pa.Array:
    first = pc.if_else(pc.starts_with(pieces, "\x1f"), pc.utf8_slice_codeunits(pieces, 1), pc.binary_join_element_wise(" ", pieces, ""))
    return pc.if_else(pc.starts_with(pieces, "\n"), pieces, first)


@dataclass(frozen=True)
class CommonWords:
    """Common words, the most frequent first, and their ids.

    They are compressed while they travel, since every executor keeps a copy on its disk.
    """

    words: pa.Array
    ids: pa.Array

    def __reduce__(self) -> tuple[Callable[[bytes], CommonWords], tuple[bytes]]:
        batch, sink = pa.record_batch([self.words, self.ids], ["words", "ids"]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return _read_common, (sink.getvalue().to_pybytes(),)


def _read_common(data: bytes) -> CommonWords:
    with pa.ipc.open_stream(data) as stream:
        return CommonWords(*stream.read_next_batch().columns)


def _to_bytes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, the lowest first, and how many bytes each needs."""
    parts = numbers[:, None] >> np.arange(0, 35, 7)
    more = parts[:, 1:] > 0
    bytes_ = (parts & 127).astype(np.uint8)
    bytes_[:, :-1] |= more.astype(np.uint8) << 7
    used = np.ones(bytes_.shape, bool)
    used[:, 1:] = more
    return bytes_[used], used.sum(axis=1)


def _from_bytes(data: np.ndarray) -> np.ndarray:
    if not len(data):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], data[:-1] < 128]))
    step = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * step, starts)


def _encode(definition: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace ``number`` and ``word`` by ``entry``, the bytes of the number and then the word's ids.

    Rows are sorted by word, so that each is encoded once.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            codes = encode_words(definition.value, spelled(words.dictionary)).take(words.indices).cast(pa.binary())
            release_memory()
            data, sizes = _to_bytes(batch.column("number").to_numpy().astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            numbers = pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            entries = pc.binary_join_element_wise(numbers, codes, pa.scalar(b""))
            yield pa.RecordBatch.from_arrays([batch.column("key"), entries], ["key", "entry"])

    return encode


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a batch of texts."""
    for batch in batches:
        found = pc.value_counts(split_words(batch.column("text")).flatten())
        release_memory()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "times"])


def _with_ids(definition: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the ids of each word."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_words(definition.value, spelled(batch.column("word"))).cast(pa.binary())
            release_memory()
            yield pa.RecordBatch.from_arrays([batch.column("word"), ids], ["word", "ids"])

    return add


def common_words(docs: DataFrame, definition: Broadcast, most: int = COMMON, sampled: int = SAMPLED) -> Broadcast:
    """The words that are most frequent in about ``sampled`` documents, and their ids.

    An executor encodes them, so that the driver never holds a tokenizer.
    """
    share = min(1.0, sampled / max(1, docs.count()))
    words = docs.sample(share, seed=7).select("text").mapInArrow(_counted, "word string, times bigint")
    words = words.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(most).select("word")
    found = words.mapInArrow(_with_ids(definition), "word string, ids binary").toArrow()
    common = CommonWords(found["word"].combine_chunks(), found["ids"].combine_chunks().cast(pa.large_binary()))
    shared = docs.sparkSession.sparkContext.broadcast(common)
    del found, common
    release_memory()
    return shared


def _places(texts: pa.Array, common: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Where each word of some texts stands in a list of common words; for rare ones, behind it by their number.

    Returns these places and how many each text has; then, for the rare words of
    each text in the order in which it first holds them, the word, its text and
    its number.
    """
    pieces = split_words(texts)
    words = pieces.flatten().dictionary_encode()
    kinds = words.indices.to_numpy()
    known = pc.fill_null(pc.index_in(words.dictionary, value_set=common), -1).to_numpy()
    place = known[kinds].astype(np.int64)
    rare = np.flatnonzero(place < 0)
    text = np.repeat(np.arange(len(texts)), pieces.value_lengths())[rare]
    pairs, first, back = np.unique(text * max(1, len(known)) + kinds[rare], return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    owner, kind = np.divmod(pairs[order], max(1, len(known)))
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    place[rare] = len(common) + number[rank[back]]
    return place, pieces.value_lengths().to_numpy(), words.dictionary.take(pa.array(kind)), owner, number


def _packed(place: np.ndarray, packer: zstandard.ZstdCompressor) -> bytes:
    """Compressed places; common words have low ones, which need fewer bytes."""
    return packer.compress(_to_bytes(place)[0].tobytes())


def _unpacked(packed: bytes, unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
    return _from_bytes(np.frombuffer(unpacker.decompress(packed), np.uint8))


def _parted(entries: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The numbers at the start of entries, and the ids that follow them."""
    if not len(entries):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    ends = np.frombuffer(entries.buffers()[1], np.int32)[entries.offset : entries.offset + len(entries) + 1].astype(np.int64)
    data, ends = np.frombuffer(entries.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]
    last = np.flatnonzero(data < 128)  # a number ends with the first such byte of its entry
    after = last[np.searchsorted(last, ends[:-1])] + 1
    edges = np.zeros(len(data) + 1, np.int8)
    edges[ends[:-1]] = 1
    edges[after] -= 1
    head = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    ends[1:] -= np.cumsum(after - ends[:-1])
    return _from_bytes(data[head]), pa.Array.from_buffers(pa.large_binary(), len(entries), [None, pa.py_buffer(ends), pa.py_buffer(data[~head])])


def encode(docs: DataFrame, path: str, *kept: str) -> DataFrame:
    """One row per document: ``doc_id``, the columns ``kept`` and ``ids``, an array of token ids.

    ``docs`` has ``doc_id`` and ``text``; columns that aren't kept are ignored.  A null or
    empty text has no ids.  Rows that share an id, or have none, each keep
    their own row.
    """
    text = F.coalesce("text", F.lit(""))
    docs = in_small_batches(docs).select("doc_id", *kept, text.alias("text"), F.xxhash64("doc_id", text).alias("text_key"))
    definition = share_definition(docs, path)
    common = common_words(docs, definition)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, words, owner, number = _places(batch.column("text"), common.value.words)
            release_memory()
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(owner)), pa.array(number.astype(np.int32)), words], ["key", "number", "word"])

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=3)
        place, sizes = _places(texts, common.value.words)[:2]
        release_memory()
        return pa.array([_packed(part, packer) for part in np.split(place, np.cumsum(sizes)[:-1])], pa.binary())

    @F.arrow_udf("array<int>")
    def assemble(packed: pa.Array, rare: pa.Array) -> pa.Array:
        unpacker = zstandard.ZstdDecompressor()
        texts = [_unpacked(text, unpacker) for text in packed.to_pylist()]
        place, sizes = np.concatenate(texts), np.array([len(text) for text in texts])
        counts, entries = pc.fill_null(rare.value_lengths(), 0).to_numpy(), rare.flatten()
        starts = np.cumsum(counts) - counts  # the first entry of each text
        number, codes = _parted(entries)
        # Entries come in any order; each goes to the place of its number.
        order = np.zeros(len(entries), np.int64)
        order[np.repeat(starts, counts) + number] = np.arange(len(entries))
        codes = pa.concat_arrays([common.value.ids, codes.take(pa.array(order))])
        place += np.where(place >= len(common.value.words), np.repeat(starts, sizes), 0)
        codes = codes.take(pa.array(place))
        release_memory()
        return put_together(np.concatenate([[0], np.cumsum(sizes)]), codes, id_type(definition.value))

    rare = docs.select("text_key", "text").mapInArrow(rare_words, "key bigint, number int, word string")
    rare = rare.repartition("word").sortWithinPartitions("word").mapInArrow(_encode(definition), "key bigint, entry binary")
    rare = rare.groupBy("key").agg(F.collect_set("entry").alias("rare"))
    packed = docs.select("doc_id", *kept, "text_key", pack("text").alias("packed"))
    return packed.join(rare, packed["text_key"] == rare["key"], "left").select("doc_id", *kept, assemble("packed", "rare").alias("ids"))


def decoded(ids: Column | str, definition: Broadcast) -> Column:
    """The text that ids stand for; bytes that aren't UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        pieces = vocabulary(definition.value).take(column.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(column.value_lengths(), 0).to_numpy())])
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1][ends] if len(pieces) else np.zeros(len(ends), np.int64)
        whole = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pieces.buffers()[2]])
        try:
            return whole.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in whole.to_pylist()], pa.string())

    return decode(ids)

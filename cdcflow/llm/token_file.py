"""Write token ids as Arrow files of equal-length sequences, and read them back.

The ids of all documents, in the order of their ids, form one long run.  Each
task packs its stretch of the run into an Arrow file whose record batches have
two fixed-size-list columns: ``ids`` and ``mask``, which is false where the
last sequence is filled up.  Any sequence can be read without decoding what
stands before it, and without a copy where the file is memory-mapped.

An index with one row per document says where its ids are.  A task that runs
again writes a new file, and the index names the file of the attempt that was
kept, so a lost executor leaves no gap and nothing twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.store import in_small_batches
from cdcflow.llm.tokens import encode_words, id_type, put_together, share_definition, tokenizer

#: Ids in a sequence; sequences in a record batch.
LENGTH, BATCH = 2048, 256

#: A comma or full stop between a letter and a space is a word of its own.
_STOP = r"([A-Za-zÀ-ÖØ-öø-ÿ])([,.] )"
#: Stands for the end id; no text holds this word, since texts are cut at spaces.
_END = "\n"


def token_ids(text: Column | str, definition: Broadcast, end: int) -> Column:
    """The ids of a text and an end id, for a tokenizer that drops white space.

    Such a tokenizer encodes each word by itself, so each distinct word of a
    batch of texts is encoded once.  The result is an array of 32-bit integers.
    A null text counts as empty.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parted = pc.replace_substring_regex(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), _STOP, r"\1 \2")
        pieces = pc.split_pattern(pc.binary_join_element_wise(parted, _END, " "), " ")
        words = pieces.flatten().dictionary_encode()
        kind = id_type(definition.value)
        codes = pa.concat_arrays([encode_words(definition.value, words.dictionary), pa.array([np.array([end], kind).tobytes()], pa.large_binary())])
        ends = pc.equal(words.dictionary, _END).to_numpy(zero_copy_only=False)
        place = np.where(ends, len(ends), np.arange(len(ends)))[words.indices.to_numpy()]
        return put_together(pieces.offsets.to_numpy() - pieces.offsets[0].as_py(), codes.take(pa.array(place)), kind)

    return encode(text)


def _writer(folder: str, kind: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write rows of (doc_id, ids) to a file of this task; give one index row for each."""
    values = pa.from_numpy_dtype(kind)
    schema = pa.schema([("ids", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length))])

    def sequences(ids: np.ndarray) -> pa.RecordBatch:
        filled = np.zeros(-(-len(ids) // length) * length, kind)
        filled[: len(ids)] = ids
        mask = pa.array(np.arange(len(filled)) < len(ids))
        return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x, length) for x in (pa.array(filled), mask)], schema=schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/tokens-{uuid.uuid4().hex}.arrow"
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(place))
        at, held = 0, np.zeros(0, kind)
        with system.open_output_stream(place) as out, pa.ipc.new_file(out, schema) as file:
            for batch in batches:
                sizes = batch.column("ids").value_lengths().to_numpy()
                held = np.concatenate([held, batch.column("ids").flatten().to_numpy().astype(kind)])
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                while len(held) >= BATCH * length:
                    file.write_batch(sequences(held[: BATCH * length]))
                    held = held[BATCH * length :]
                names = pa.array([path] * len(sizes), pa.string())
                parts = pa.array(np.full(len(sizes), part, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), parts, names, pa.array(starts.astype(np.int64)), pa.array(sizes.astype(np.int64))], ["doc_id", "part", "file", "offset", "n_tokens"])
            if len(held):
                file.write_batch(sequences(held))

    return write


def write_tokens(docs: DataFrame, path: str, folder: str, end: int, length: int = LENGTH) -> DataFrame:
    """Encode documents with the tokenizer in a file and write them under a folder that all executors share.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  Returns the index, which is
    also kept as a table in the folder: ``doc_id``, ``file``, ``offset`` (of the
    document's first id in the file), ``start`` (in the run of all documents)
    and ``n_tokens``, with the end id.  Documents without an id come first; the
    order among equal ids follows their texts.  Ids take two bytes each where
    the vocabulary allows, else four.
    """
    definition = share_definition(docs, path)
    kind = "uint16" if max([end, *tokenizer(definition.value).get_vocab().values()]) < 1 << 16 else "uint32"
    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ids = ordered.select("doc_id", token_ids("text", definition, end).alias("ids"))
    index = ids.mapInArrow(_writer(folder, kind, length), "doc_id bigint, part int, file string, offset bigint, n_tokens bigint")
    index.write.parquet(f"{folder}/index")
    index = docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    index = index.join(parts, "part")
    return index.select("doc_id", "file", "offset", (F.col("before") + F.col("offset")).alias("start"), "n_tokens")


class TokenFile:
    """Random access to the ids in one file; local files are memory-mapped."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        source = pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.held = -1, np.zeros(0)

    def batch(self, number: int) -> np.ndarray:
        """All ids of a record batch, without a copy where the file is mapped."""
        if number != self.at:
            self.at, self.held = number, self.file.get_batch(number).column("ids").flatten().to_numpy()
        return self.held

    def read(self, start: int, size: int) -> np.ndarray:
        """So many ids from a position on."""
        step, found = BATCH * self.length, []
        while size > 0:
            some = self.batch(start // step)[start % step :][:size]
            found.append(some)
            start, size = start + len(some), size - len(some)
        return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens")))
        found = []
        for path, offset, size in rows:
            if path != name:
                name, file = path, TokenFile(path)
            found.append(file.read(offset, size).astype("<u4").tobytes())
        yield batch.append_column("ids", pa.array(found, pa.binary()))


def read_tokens(index: DataFrame) -> DataFrame:
    """The index with the ids of each document as ``ids``: 32-bit little-endian integers, read from the files."""
    fields = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(_read, f"{fields}, ids binary")

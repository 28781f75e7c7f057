import os
import pickle

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from cdcflow.llm import bpe, tokens
from tests.llm.rows import ODD, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ODD + [prose(k, 50) for k in range(20)]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_pieces_spell_the_text():
    texts = [text or "" for text in TEXTS]
    for text, pieces in zip(texts, bpe.split_words(pa.array(texts))):
        assert "".join(bpe.spelled(pieces.values).to_pylist()) == text


def test_packed_places_come_back():
    for place in ([], [0], [127, 128, 0, 16383, 16384, 2**21, 2**28, 2**31], list(range(300))):
        packed = bpe._packed(np.array(place, np.int64), zstandard.ZstdCompressor())
        assert bpe._unpacked(packed, zstandard.ZstdDecompressor()).tolist() == place


def test_common_words_travel_compressed():
    words = pa.array([f" word{k}" for k in range(20_000)])
    common = bpe.CommonWords(words, words.cast(pa.large_binary()))
    sent = pickle.dumps(common)
    assert len(sent) < (common.words.nbytes + common.ids.nbytes) / 2
    back = pickle.loads(sent)
    assert back.words.equals(common.words) and back.ids.equals(common.ids)


def test_numbers_of_rare_words_take_few_bytes(spark, plain):
    numbers = [0, 127, 128, 20_000, 2**31 - 1]
    words = ["\x1f", "one", "two", "\nthree", "\x1ffour"]
    batch = pa.record_batch([pa.array(range(5)), pa.array(numbers, pa.int32()), pa.array(words)], ["key", "number", "word"])
    with open(PATH, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    (found,) = bpe._encode(definition)(iter([batch]))
    ids = [plain.encode(word, add_special_tokens=False).ids for word in ["", " one", " two", "\nthree", "four"]]
    assert [len(entry) for entry in found["entry"].to_pylist()] == [size + 2 * len(some) for size, some in zip([1, 1, 2, 3, 5], ids)]
    for start in (0, 2):
        number, codes = bpe._parted(found["entry"].slice(start))
        assert number.tolist() == numbers[start:]
        assert [np.frombuffer(code, "<u2").tolist() for code in codes.to_pylist()] == ids[start:]


@pytest.mark.parametrize("common", [bpe.COMMON, 5])
def test_ids_and_texts_equal_the_tokenizers(spark, plain, monkeypatch, common):
    monkeypatch.setattr(bpe.common_words, "__defaults__", (common, bpe.SAMPLED))
    ids = bpe.encode(documents(spark, TEXTS), PATH)
    rows = ids.select("*", bpe.decoded("ids", tokens.share_definition(ids, PATH)).alias("text")).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["text"] == plain.decode(expected, skip_special_tokens=False) == (text or "")


def test_repeated_and_missing_ids_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(bpe.common_words, "__defaults__", (1, bpe.SAMPLED))
    docs = spark.createDataFrame([(None, "one two"), (None, "three four"), (1, "five six"), (1, "five six"), (1, None)], "doc_id bigint, text string")
    ids = bpe.encode(docs, PATH)
    texts = ids.select(bpe.decoded("ids", tokens.share_definition(ids, PATH)).alias("text")).collect()
    assert sorted(row["text"] for row in texts) == ["", "five six", "five six", "one two", "three four"]
    assert bpe.encode(docs.limit(0), PATH).count() == 0


def test_bytes_that_are_not_text_are_marked(spark, plain):
    ids = plain.encode("\U0001f600", add_special_tokens=False).ids[:1]
    df = spark.createDataFrame([(ids,), ([],), (None,)], "ids array<int>")
    rows = df.select(bpe.decoded("ids", tokens.share_definition(df, PATH)).alias("text")).collect()
    assert [row["text"] for row in rows] == [plain.decode(ids), "", ""]


def test_only_executors_load_the_tokenizer(spark):
    """It would take more of the driver's memory than all else that its Python holds."""
    loaders = tokens.tokenizer, tokens.id_type, tokens.vocabulary, tokens.by_rank
    for loader in loaders:
        loader.cache_clear()
    assert bpe.encode(documents(spark, TEXTS), PATH).count() == len(TEXTS)
    assert [loader.cache_info().misses for loader in loaders] == [0] * 4

import os

import numpy as np
import pyarrow as pa
import pytest

from cdcflow.llm import tokens
from tests.llm.rows import ODD, WORDS, prose


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_have_the_ids_that_the_tokenizer_gives(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    words = WORDS + [word for text in ODD if text for word in text.split(" ")] + prose(1, 500).split() + [" Straße", "\nÀ", "don't", "we'll", "x\x01y", "\x01", "Ünder-score_d", "a1b2", "ﬁ", "É"]
    words += ["".join(chr(c) for c in np.random.default_rng(k).choice([*range(65, 91), *range(97, 123), *range(192, 215)], 1 + k % 40)) for k in range(3000)]
    found = tokens.encode_words(definition, pa.array(words)).to_pylist()
    expected = tokens.tokenizer(definition).encode_batch(words, add_special_tokens=False)
    for word, ids, known in zip(words, found, expected, strict=True):
        assert np.frombuffer(ids, tokens.id_type(definition)).tolist() == known.ids, word
    assert len(tokens.encode_words(definition, pa.array([], pa.string()))) == 0

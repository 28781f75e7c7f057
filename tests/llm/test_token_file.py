import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cdcflow.llm import token_file
from tests.llm.rows import ODD, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ODD + [prose(k, 30) for k in range(20)] + ['say "no", then go. İstanbul ΣΑΣ ﬁn', "it's, don't."]


@pytest.mark.parametrize("length", [7, 2048])
def test_files_give_back_what_the_tokenizer_makes(spark, tmp_path, length):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    index = token_file.write_tokens(documents(spark, TEXTS), PATH, str(tmp_path), end=2, length=length)
    start = 0
    for row, text in zip(token_file.read_tokens(index).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    masked = 0
    for path in {row["file"] for row in index.collect()}:
        file = token_file.TokenFile(path).file
        masked += sum(np.count_nonzero(file.get_batch(k).column("mask").flatten()) for k in range(file.num_record_batches))
    assert masked == start


def test_no_documents_and_missing_ids(spark, tmp_path):
    assert token_file.write_tokens(documents(spark, []), PATH, f"{tmp_path}/a", end=2).count() == 0
    docs = spark.createDataFrame([(None, "one"), (3, "two"), (3, "two"), (None, None)], "doc_id bigint, text string")
    rows = token_file.read_tokens(token_file.write_tokens(docs, PATH, f"{tmp_path}/b", end=2)).orderBy("start").collect()
    assert [(row["doc_id"], row["n_tokens"]) for row in rows] == [(None, 1), (None, 2), (3, 2), (3, 2)]

import math
import re
from collections import Counter

import numpy as np

from cdcflow.llm import search
from tests.llm.rows import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def ranked(texts, items, most):
    """Every document scored for every item, one term at a time."""
    docs = {k: Counter(terms(text)) for k, text in enumerate(texts, 1)}
    docs = {k: found for k, found in docs.items() if found}
    n, total = len(docs), sum(sum(found.values()) for found in docs.values())
    df = Counter(term for found in docs.values() for term in found)
    rows = []
    for name, text in items:
        scores = []
        for k, found in docs.items():
            m = 75 + 25 * sum(found.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t in terms(text) if t in found)
            scores += [(-score, k)] if score else []
        rows += [(name, place, k, -score) for place, (score, k) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_equals_scoring_every_document(spark):
    texts = ODD + [prose(k, 5 + k % 90) for k in range(700)] + [prose(3, 40)] * 30
    items = [(k, prose(k, 12)) for k in range(8)] + [(8, None), (9, "..."), (10, "Zebra"), (11, "bal " * 3000), (12, "É don é 7")]
    table = spark.createDataFrame(items, "item_id int, text string")
    for parts in (1, 7):
        found = search.search(documents(spark, texts).repartition(parts), table)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == ranked(texts, items, 20)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS", 3)
    texts, items = [prose(k, 30) for k in range(50)], [(f"i{k}", prose(k, 9)) for k in range(7)]
    found = search.search(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), most=4)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 4)


def test_layers_keep_partial_sums_exact():
    weights = np.random.default_rng(1).integers(0, 5 * search.LARGEST, (3, search.WIDTH + 5))
    total = np.zeros_like(weights)
    for column, part in search._layers(weights):
        assert part.sum(axis=1).max() * search.IMPACT < 2**53
        total[:, column : column + part.shape[1]] += part.astype(int)
    assert (total == weights).all()


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (None, "one two", 1), (4, "one two", 2), (3, None, 3), (2, "three", 4)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame([(1, "One", 0), (1, "THREE", 0)], "item_id int, text string, rank int")
    rows = search.search(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [(1, 1, 4), (1, 2, None), (1, 3, None), (1, 1, 2)]))
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0

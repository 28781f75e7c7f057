import re

import numpy as np
import pytest

from cdcflow.llm import jaccard
from tests.llm.rows import ODD, changed, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def expected(rows):
    """Every pair compared, groups joined one link at a time."""
    sets = [(i, shingles(text)) for i, text in rows]
    group = {i: i for i, _ in rows}
    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets}


def found(df):
    return {tuple(row) for row in df.collect()}


def test_groups_equal_those_of_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):
        base = prose(seed, 9 + 17 * seed)
        texts += [base, base.upper(), *(changed(base, k, 1 + k * seed // 4) for k in range(5))]
    rows = list(enumerate(texts, 1))
    assert found(jaccard.link_documents(documents(spark, texts))) == expected(rows)


def test_chain_of_edits_is_one_group(spark):
    texts = [prose(5, 200)]
    for seed in range(12):
        texts.append(changed(texts[-1], seed, 2))
    groups = expected(list(enumerate(texts, 1)))
    assert found(jaccard.link_documents(documents(spark, texts))) == groups
    assert not jaccard.link_documents(documents(spark, [texts[0], texts[-1]])).where("component_id = 1 and doc_id = 2").count()


@pytest.mark.parametrize("texts", [[], [None, ""], ["same five words stand here"] * 4])
def test_tables_with_little_in_them(spark, texts):
    assert found(jaccard.link_documents(documents(spark, texts))) == expected(list(enumerate(texts, 1)))


def test_missing_and_repeated_ids(spark):
    text = prose(3, 60)
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (2, text, 4)], "doc_id bigint, text string, n int")
    rows = sorted(map(tuple, jaccard.link_documents(docs).collect()), key=str)
    assert rows == [(2, 56, 2), (4, 56, 2), (4, 56, 2), (None, 56, None)]


@pytest.mark.parametrize("size", [5, 600, 3_000, 40_000])
def test_outlines_tell_long_sets_apart_and_keep_links(size):
    values = np.random.default_rng(size).integers(0, 1 << 63, 3 * size).astype(np.uint64)
    own, other = values[:size], values[size : 2 * size]
    assert jaccard.far_apart(jaccard.outline(own), jaccard.outline(other), 2 * size)
    changed = size // 9  # so many shingles replaced leave an overlap of four fifths
    linked = np.concatenate([own[changed:], other[:changed]])
    assert not jaccard.far_apart(jaccard.outline(own), jaccard.outline(linked), 2 * size)
    longer = np.concatenate([own, other[: size // 4]])
    assert not jaccard.far_apart(jaccard.outline(longer), jaccard.outline(own), len(longer) + size)

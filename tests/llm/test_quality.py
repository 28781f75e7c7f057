import re
from collections import Counter

import numpy as np

from cdcflow.llm import quality, trees
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times, inside, seen, again = Counter(windows), set(), set(), 0
    for k, window in enumerate(windows):
        inside |= set(range(k, k + 5)) if times[window] > 1 else set()
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_counts_equal_those_of_plain_python(spark):
    texts = [*ODD, "a b c d e " * 4, "a\nb\na\n\na", "# | $ x\n# | $ x", prose(2, 30) + "\n" + prose(2, 30), "w w w w w w"]
    rows = documents(spark, texts).select("doc_id", quality.statistics("text").alias("s")).select("doc_id", "s.*").collect()
    for row, text in zip(sorted(rows), texts):
        n, _, _, _, repeated = counted(text)
        assert row[1:6] == counted(text)
        assert row["base_failed"] == (n < 10 or 100 * repeated > 20 * n)


def test_no_rows(spark):
    assert documents(spark, []).select(quality.statistics("text")).count() == 0


def test_trees_learn_on_held_out_rows_and_keep_the_direction():
    draw = np.random.default_rng(3)
    rows = draw.random((4000, 3))
    labels = ((rows[:, 0] < 0.5) & (rows[:, 1] > 0.3)).astype(int)
    model = trees.fit(rows[:3000], labels[:3000], np.array([-1, 0, 0]))
    assert ((model.score(rows[3000:]) > 0) == labels[3000:]).mean() > 0.97
    scores = [model.score(np.column_stack([np.full(500, x), rows[:500, 1:]])) for x in np.linspace(0, 1, 40)]
    assert all((later <= earlier + 1e-9).all() for earlier, later in zip(scores, scores[1:]))


def test_a_single_class_keeps_it():
    assert trees.fit(np.ones((5, 2)), np.ones(5), np.zeros(2)).score(np.zeros((3, 2))).min() > 0
    assert len(trees.fit(np.zeros((0, 2)), np.zeros(0), np.zeros(2)).score(np.zeros((3, 2)))) == 3


def test_trained_rules_reject_made_up_junk(spark):
    good = [prose(k, 40 + k) for k in range(60)]
    bad = [" ".join(word + "%%%" for word in prose(k, 40 + k).split()) for k in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k + 1, int(k < 60)) for k in range(0, 120, 2)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    kept = docs.select("doc_id", quality.statistics("text", quality.train(docs, labels))["kept"].alias("kept")).where("kept").collect()
    assert {row["doc_id"] for row in kept} == set(range(1, 61))

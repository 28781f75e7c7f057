import random

from pyspark.sql import functions as F

from cdcflow.llm import fingerprints
from tests.llm.rows import ODD, changed, documents, prose


def test_likeness_falls_with_the_edits(spark):
    texts = [prose(k, 300) for k in range(20)]
    few, many = ([changed(text, 1, n) for text in texts] for n in (2, 20))
    rows = spark.createDataFrame(list(zip(texts, few, many, texts[1:] + texts[:1])), "text string, few string, many string, other string")
    made = rows.select(*(fingerprints.fingerprint(c).alias(c) for c in rows.columns))
    means = made.select(*(F.avg(fingerprints.likeness("text", c)) for c in rows.columns)).first()
    assert means[0] == 1 and means[1] > 0.75 and means[1] > means[2] + 0.1 > means[3] + 0.2


def test_a_fingerprint_depends_on_the_text_alone():
    texts = [text or "" for text in ODD] + [prose(k, 20 * k) for k in range(20)]
    alone = [fingerprints._walk([text])[0] for text in texts]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    assert [alone[k] for k in order] == fingerprints._walk([texts[k] for k in order])
    assert all(fingerprints.alike(a, a) == 1 for a in alone)
    assert len(set(alone)) == len(set(texts)) and alone[0] == ""


def test_near_copies_meet_in_a_group(spark):
    texts = [prose(k, 200) for k in range(10)]
    docs = documents(spark, texts + [changed(text, 3, 1) for text in texts] + [texts[0], None, ""])
    made = docs.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))
    found = {row["doc_id"]: row["copy_of"] for row in fingerprints.near_copies(made).collect()}
    assert sum(found.get(k + 11) == k + 1 for k in range(10)) >= 8
    assert found[21] == 1 and all(copy in (k, k - 10, 1) for k, copy in found.items())
    assert fingerprints.near_copies(made.limit(0)).count() == 0


def test_near_copies_meet_though_the_first_of_their_bands_is_another_text(spark):
    # Made-up fingerprints: the first two share a doubling each with the others, and so all of its bands.
    prints = ["4" * 32 + "2" * 32 + "5" * 32, "6" * 32 + "7" * 32 + "3" * 32, "1" * 32 + "2" * 32 + "3" * 32, "0" + "1" * 31 + "2" * 32 + "3" * 32]
    made = spark.createDataFrame(list(enumerate(prints, 1)), "doc_id bigint, fingerprint string")
    assert sorted(map(tuple, fingerprints.near_copies(made).collect())) == [(3, 3), (4, 3)]

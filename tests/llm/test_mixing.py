from collections import Counter

from cdcflow.llm import mixing
from tests.llm.rows import documents


def order(df):
    return [row["source"] for row in df.orderBy("place", "turn").collect()]


def test_every_block_stands_in_its_window(spark):
    parts = {"a": 7, "b": 2, "c": 1, None: 3}
    rows = mixing.turns(spark.createDataFrame(list(parts.items()), "source string, parts bigint")).collect()
    assert sorted(place for row in rows for place in row["places"]) == list(range(13))
    for row in rows:
        share = parts[row["source"]]
        for k, place in enumerate(row["places"]):
            assert k * 13 // share <= place < -(-(k + 1) * 13 // share)


def test_every_stretch_is_within_a_block_of_the_target(spark):
    rows = [(k, "x", source) for k, source in enumerate(["a"] * 600 + ["b"] * 300 + ["c"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0)], "source string, weight double")
    found = order(mixing.mix(docs, weights, block=4, period=10))
    assert len(found) == 1100
    for n in range(4, 1000, 4):
        seen = Counter(found[:n])
        assert all(abs(seen[s] - share * n) < 4 for s, share in (("a", 0.5), ("b", 0.3), ("c", 0.2)))


def test_weights_that_divide_no_period_stay_on_target(spark):
    shares, sizes = {"a": 0.55, "b": 0.24, "c": 0.2, "d": 0.01}, {"a": 2250, "b": 1000, "c": 850, "d": 60}
    rows = [(k, "x", source) for k, source in enumerate(s for s in sizes for _ in range(sizes[s]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    found, seen = order(mixing.mix(docs, weights, block=4, period=10)), Counter()
    for n, source in enumerate(found[:4000], 1):
        seen[source] += 1
        assert all(abs(seen[s] - share * n) < 4 for s, share in shares.items())


def test_no_document_is_lost_or_repeated(spark):
    rows = [(k % 40, None if k % 5 else "t", [None, "", "a", "b"][k % 4], k) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, place int")
    for weights in (None, spark.createDataFrame([("a", None), ("b", -1.0)], "source string, weight double")):
        mixed = mixing.mix(docs, weights, block=3, period=20)
        assert sorted(map(str, mixed.drop("place", "turn").collect())) == sorted(map(str, docs.drop("place").collect()))
        assert mixed.select("place", "turn").distinct().count() == 200
    assert mixing.mix(documents(spark, [])).count() == 0

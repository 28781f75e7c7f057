import numpy as np
from pyspark.sql import functions as F

from cdcflow.llm import classifier
from tests.llm.rows import ODD, documents, prose


def test_views_teach_each_other():
    draw = np.random.default_rng(5)
    truth = draw.random(3000) < 0.7
    views = tuple(truth[:, None] * strength + draw.normal(size=(3000, 6)) for strength in (1.2, 0.8))
    labels = np.where(np.arange(3000) < 120, truth, -1).astype(int)
    model = classifier.co_train(views, labels)
    right = (model.score(*views) > 0.5) == truth
    assert right[120:].mean() > 0.9


def test_made_up_junk_scores_low(spark):
    good, bad = [prose(k, 60) for k in range(80)], [" ".join(w + "%%%" for w in prose(k, 60).split()) for k in range(80)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k + 1, int(k < 80)) for k in range(0, 160, 2)] + [(None, 0), (2, None)], "doc_id bigint, quality int")
    scores = docs.select("doc_id", classifier.quality_score(classifier.train(docs, labels)).alias("score"))
    assert scores.where((F.col("score") > 0.5) != (F.col("doc_id") <= 80)).count() <= 2


def test_every_unlabelled_document_takes_part(spark, monkeypatch):
    docs = spark.range(7000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang", "'s' as source", "8 as n_chars")
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id bigint, quality int")
    seen = []
    monkeypatch.setattr(classifier, "teach", lambda views, known, total: seen.extend([len(known), *total(lambda rows: np.array([float(len(rows[0]))]))]))
    classifier.train(docs, labels)
    assert seen == [20, 6980]


def test_nulls_and_missing_labels(spark):
    docs = documents(spark, ODD).withColumns({"source": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")})
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    for rows in (docs, docs.limit(0)):
        scores = rows.select(classifier.quality_score(classifier.train(rows, none)).alias("score")).collect()
        assert [row["score"] for row in scores] == [1.0] * rows.count()

import corpus_pipeline
from cdcflow.llm.store import stored
from tests.llm.rows import documents, prose


def test_token_ids_keep_the_order_of_the_mix(spark):
    docs = documents(spark, [prose(k, 5 + 10 * k) for k in range(40)])
    order = [row["doc_id"] for row in docs.orderBy("source", "doc_id").collect()]
    mixed = stored(docs.repartitionByRange(4, "source", "doc_id").sortWithinPartitions("source", "doc_id"), "mixed")
    assert len(mixed.inputFiles()) > 1
    rows = corpus_pipeline.encode_texts(spark, mixed, "").orderBy("position").collect()
    assert [row["doc_id"] for row in rows] == order
    assert [row["position"] for row in rows] == list(range(40))


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Made-up rows: no text, no id, repeated ids and rows, copies, a very long text, columns with names used inside."""
    long, shared, other = prose(1, 20_000), prose(2, 300), prose(3, 300)
    secret = prose(4, 60) + " password = hunter22x " + prose(5, 60)
    texts = [(1, None), (2, ""), (3, long), (4, shared), (4, other), (5, shared + " end"), (6, secret), (6, secret), (None, prose(6, 90)), (None, prose(7, 90))]
    names = "file string, row string, before string, place string, turn string, position string, spans string, mark string, index string"
    rows = [(key, text, "en", None if k % 2 else "web", len(text or ""), *(f"{k}-{n}" for n in range(9))) for k, (key, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {names}")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, str(tmp_path)), name.replace(" ", "-"))
        assert kept.columns == docs.columns
    found = kept.collect()
    # Of the two near copies one stays, of the equal rows one, and all other texts.
    assert sorted(row["doc_id"] or 0 for row in found) in ([0, 0, 3, 4, 4, 6], [0, 0, 3, 4, 5, 6])
    assert {long, other} < {row["text"] for row in found}
    assert not any("hunter22x" in row["text"] for row in found)
    for row in found:
        k = int(row["file"].split("-")[0])
        assert tuple(row)[5:] == rows[k][5:] and row["source"] == rows[k][3]

    encoded = corpus_pipeline.run(spark, str(tmp_path)).orderBy("position").collect()
    assert [row["position"] for row in encoded] == list(range(6))
    assert all(row["n_tokens"] == len(row["ids"]) > 0 for row in encoded)


def test_all_stages_on_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

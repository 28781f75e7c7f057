import re

from cdcflow.llm import secrets
from tests.llm.rows import ODD, documents

KINDS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]

# All credentials below are made up for these tests.
KEY, HEX, OPAQUE = "AKIA" + "Q7" * 8, "0a1b" * 8, "Ab3xYz90" * 5
TEXTS = [
    f"{KEY} password=hunter22 é {HEX}",
    f"token = token: {HEX}",
    f'é\U0001f600 "API_KEY" : "{HEX}" then secret=abc and secret=abcdef',
    f"{KEY}\nAKIA123 {HEX}z{HEX}",
    "passwd==== token:short secret=token=abcdef1",
    "password=" + "x" * 50_000,
]


def base(text):
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, group, least) in enumerate(KINDS) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(start, name, end) for start, _, name, end in sorted(found)]


def spans(docs):
    rows = secrets.with_spans(secrets.marked(docs), secrets.find_secrets(docs)).collect()
    return {row["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in row["spans"]] for row in rows}


def test_plain_kinds_stand_where_python_finds_them(spark):
    texts = TEXTS + ODD
    found = spans(documents(spark, texts))
    for k, text in enumerate(texts, 1):
        assert [span for span in found[k] if span[1] in secrets.BASE] == base(text)


def test_weak_parts_need_a_part_that_completes_them(spark):
    far = " word" * 100
    texts = [f"account_id=ops7 and {OPAQUE}", f"account_id=ops7 {far} {OPAQUE}", f"api key {OPAQUE}", f"{KEY} at https://db.example.org/x", f"token none, https://db.example.org/x"]
    kinds = [[kind for _, kind, _ in found] for _, found in sorted(spans(documents(spark, texts)).items())]
    assert kinds == [["account", "opaque"], [], [], ["access", "endpoint"], []]


def test_an_unrelated_word_changes_no_span(spark):
    text = f"{OPAQUE} for https://db.example.org/x"
    found = spans(documents(spark, [text, f"{text} user", f"{text} client", OPAQUE, "https://db.example.org/x"]))
    assert [kind for _, kind, _ in found[1]] == ["endpoint"]
    assert found[1] == found[2] == found[3] and found[4] == found[5] == []


def test_redaction_keeps_all_other_text(spark):
    docs = documents(spark, [f"é password={HEX} end", "clean", None, f"{KEY}{KEY}"]).withColumnRenamed("lang", "spans")
    rows = secrets.redact(docs).orderBy("doc_id")
    assert rows.columns == docs.columns
    assert [row["text"] for row in rows.collect()] == ["é [secret] end", "clean", "", "[secret]"]


def test_repeated_rows_and_missing_ids_stay(spark):
    docs = spark.createDataFrame([(None, f"x {KEY}"), (None, f"x {KEY}"), (None, "y"), (1, f"{HEX}"), (1, "z")], "doc_id bigint, text string")
    assert sorted(row["text"] for row in secrets.redact(docs).collect()) == ["[secret]", "x [secret]", "x [secret]", "y", "z"]
    assert secrets.redact(docs.limit(0)).count() == 0

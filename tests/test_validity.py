"""Which landing rows are valid, on made-up and deliberately broken documents."""

import pytest

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import flatten
from tests.landing_rows import users_row

META, CONTENT = users_row(1, "c", 10, 0)
NO_KEY, NO_OP = users_row(None, "c", 10, 0)[0], users_row(1, None, 10, 0)[1]

CASES = [
    (META, CONTENT, None),
    (f" {META}\n", f"{CONTENT}  ", None),
    (META, f"{CONTENT} stray", "bad_json"),
    (META, f"{CONTENT}{{", "bad_json"),
    (META, f"{CONTENT}]", "bad_json"),
    (META, f"{CONTENT}}}", "bad_json"),
    (META, f"{CONTENT},{CONTENT}", "bad_json"),
    (f"{META} {META}", CONTENT, "bad_json"),
    (META, CONTENT[:-5], "bad_json"),
    (META, "", "bad_json"),
    ("", CONTENT, "bad_json"),
    (None, CONTENT, "bad_json"),
    (META, "{'payload': {'op': 'c'}}", "bad_json"),
    (META, '{"payload": {"op": "c", "ts_ms": NaN}}', "bad_json"),
    (META, f"[{CONTENT}]", "null_op"),
    (META, "null", "null_op"),
    (META, '{"payload": 5}', "null_op"),
    (META, NO_OP, "null_op"),
    (f"[{META}]", CONTENT, "null_key"),
    (NO_KEY, NO_OP, "null_key"),
]


@pytest.mark.parametrize("images", [True, False])
def test_reasons(spark, images):
    rows = spark.createDataFrame([(m, c, k) for k, (m, c, _) in enumerate(CASES)], "record_metadata string, record_content string, case int")
    found = {r.case: r.reason for r in flatten.flatten(rows, U, images=images).select("case", "reason").collect()}
    assert [found[k] for k in range(len(CASES))] == [reason for _, _, reason in CASES]


def test_rejects_keep_their_text(spark):
    rows = spark.createDataFrame([c[:2] for c in CASES], "record_metadata string, record_content string")
    found = [tuple(r) for r in flatten.rejects(rows, U).collect()]
    assert sorted(found, key=str) == sorted(((U.landing_table, *c) for c in CASES if c[2]), key=str)

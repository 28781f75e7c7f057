"""Source-against-replica comparison on small built rows (made up for the tests)."""

from cdcflow.operators import reconcile


def test_missing_extra_and_different_with_null_safe_columns(spark):
    src = spark.createDataFrame(
        [(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, "d", None)], "id bigint, name string, email string"
    )
    rep = spark.createDataFrame(
        [(1, "a", None), (2, "B", "x"), (3, "c", None), (5, "e", "z")], "id bigint, name string, email string"
    )
    got = {r.id: (r.status, r.columns) for r in reconcile.compare(src, rep, ["id"], ["name", "email"]).collect()}
    assert got == {2: ("different", "name"), 3: ("different", "email"), 4: ("missing", None), 5: ("extra", None)}

"""Literal-relation inserts checked against the dump itself."""

from pyspark.sql import functions as F

from cdcflow.plans import mutations
from cdcflow.sources import tables


def test_inline_values_appends_named_products_after_the_largest_key(spark, sf0001):
    out = mutations.inline_values(spark, sf0001).toPandas()
    dump = tables.latest_dump(tables.read_table(spark, sf0001, tables.SOURCE_PRODUCT)).toPandas()
    top = int(dump["id"].max())
    new = out[out["id"] > top].sort_values("id")
    assert len(out) == len(dump) + len(new)
    assert list(zip(new["id"], new["name"], new["description"])) == [
        (top + 1, "shelf bracket, 20 cm", "steel, white, two screws"),
        (top + 2, "desk lamp", "warm light, folds flat"),
        (top + 3, "linen notebook", "160 dotted pages"),
    ]
    assert set(out[out["id"] <= top]["id"]) == set(dump["id"])


def test_insert_rows_keys_follow_old_key_order(spark, sf0001):
    out = mutations.insert_users_rows(spark, sf0001)
    dump = mutations.latest_users(spark, sf0001)
    top = dump.agg(F.max("id")).first()[0]
    added = out.filter(F.col("id") > top).orderBy("id").collect()
    sources = (
        dump.filter((F.unix_millis("created_on") >= mutations.SIGNUP_YEAR_FROM_MS)
                    & (F.unix_millis("created_on") < mutations.SIGNUP_YEAR_TO_MS))
        .orderBy("id").collect()
    )
    assert len(added) == len(sources)
    for new, old in zip(added, sources):
        assert new.name == (old.name.lower() if old.name is not None else None)
        assert new.phone is None

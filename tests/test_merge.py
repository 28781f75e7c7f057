"""Merge semantics on small built histories, and laws over the given tables."""

import random

from pyspark.sql import functions as F

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import changelog, replica
from cdcflow.operators.flatten import flatten, valid_events
from cdcflow.plans import changelog as changelog_jobs
from cdcflow.plans.replicas import valid_events as landing_events
from cdcflow.sources import tables
from tests.landing_rows import landing, users_row


def _replica(spark, rows):
    return replica.build_replica(valid_events(landing(spark, rows), U), U)


def _one(spark, rows):
    out = _replica(spark, rows).collect()
    return out[0] if out else None


def test_update_without_row_inserts(spark):
    assert _one(spark, [(1, "u", 10, 0)]).cdc_operation == "u"


def test_created_then_deleted_in_one_batch_leaves_nothing(spark):
    assert _one(spark, [(1, "c", 10, 0), (1, "d", 20, 1)]) is None


def test_recreated_key_keeps_last_row(spark):
    row = _one(spark, [(1, "c", 10, 0, {"name": "a"}), (1, "d", 20, 1), (1, "c", 30, 2, {"name": "b"})])
    assert row.name == "b"


def test_disorder_and_time_over_position(spark):
    assert _one(spark, [(1, "u", 20, 0, {"name": "new", "pos": 100}), (1, "c", 10, 1, {"name": "old", "pos": 200})]).name == "new"


def test_numeric_position_and_file_rollover(spark):
    assert _one(spark, [(1, "u", 10, 0, {"name": "a", "pos": 999}), (1, "u", 10, 1, {"name": "b", "pos": 1000})]).name == "b"
    rows = [(1, "u", 10, 0, {"name": "a", "file": "mysql-bin.000003", "pos": 900}),
            (1, "u", 10, 1, {"name": "b", "file": "mysql-bin.000004", "pos": 4})]
    assert _one(spark, rows).name == "b"


def test_full_tie_goes_to_higher_offset_and_null_time_loses(spark):
    assert _one(spark, [(1, "u", 10, 5, {"name": "a"}), (1, "u", 10, 6, {"name": "b"})]).name == "b"
    assert _one(spark, [(1, "u", None, 9, {"name": "a"}), (1, "u", 10, 1, {"name": "b"})]).name == "b"


def test_bad_records_are_rejected(spark):
    # Deliberately broken rows, made up for the test.
    good = users_row(1, "c", 10, 0)
    rows = [good, (good[0], good[1][:-5]), users_row(None, "c", 10, 1), users_row(2, None, 10, 2)]
    df = spark.createDataFrame(rows, "record_metadata string, record_content string")
    reasons = sorted(r.reason or "ok" for r in flatten(df, U).select("reason").collect())
    assert reasons == ["bad_json", "null_key", "null_op", "ok"]


def test_late_update_guarded_and_unguarded(spark):
    first = valid_events(landing(spark, [(1, "u", 20, 0, {"name": "t20"})]), U)
    late = valid_events(landing(spark, [(1, "u", 10, 1, {"name": "t10"})]), U)
    plain = replica.apply_changes(replica.build_replica(first, U), late, U)
    assert plain.collect()[0].name == "t10"
    guarded = replica.merge_guarded(replica.newest_state(first, U), late, U)
    assert guarded.collect()[0].name == "t20"


def test_late_update_after_delete(spark):
    b1 = valid_events(landing(spark, [(1, "c", 10, 0)]), U)
    b2 = valid_events(landing(spark, [(1, "d", 30, 1)]), U)
    b3 = valid_events(landing(spark, [(1, "u", 20, 2)]), U)
    plain = replica.apply_changes(replica.apply_changes(replica.build_replica(b1, U), b2, U), b3, U)
    assert [r.cdc_operation for r in plain.collect()] == ["u"]
    g = replica.merge_guarded(replica.merge_guarded(replica.newest_state(b1, U), b2, U), b3, U)
    assert replica.live_rows(g).count() == 0


def test_guarded_merge_ignores_batching(spark, sf0001):
    ev = landing_events(spark, sf0001, U).persist()
    whole = replica.newest_state(ev, U).select(*replica.replica_columns(U))
    rng = random.Random(4)
    parts = ev.randomSplit([1.0, 1.0, 1.0], seed=rng.randint(0, 1000))
    order = list(range(3))
    rng.shuffle(order)
    state = replica.newest_state(parts[order[0]], U)
    for i in order[1:]:
        state = replica.merge_guarded(state, parts[i], U)
        state = state.checkpoint(eager=True)
    again = replica.merge_guarded(state, parts[order[-1]], U)  # replaying a batch changes nothing
    cols = replica.replica_columns(U)
    assert whole.exceptAll(state.select(*cols)).isEmpty() and state.select(*cols).exceptAll(whole).isEmpty()
    assert again.exceptAll(state).isEmpty() and state.exceptAll(again).isEmpty()


def test_derived_changes_turn_old_dump_into_new(spark, sf0001):
    dumps = tables.read_table(spark, sf0001, tables.SOURCE_USERS)
    old, new = tables.earliest_dump(dumps), tables.latest_dump(dumps)
    cols = changelog_jobs.USERS_COLUMNS
    ch = changelog.derive_changes(old, new, ["id"], cols)
    applied = changelog.apply_net_changes(old.select("id", *cols), ch, ["id"], cols)
    want = new.select("id", *cols)
    assert applied.exceptAll(want).isEmpty() and want.exceptAll(applied).isEmpty()


def test_key_updates_split_in_two(spark):
    ev = valid_events(landing(spark, [(9, "u", 10, 0, {"before_id": 1}), (2, "u", 10, 1)]), U)
    rows = sorted(tuple(r) for r in changelog.split_key_updates(ev).collect())
    assert rows == [(0, 0, 0, 1, "d"), (0, 0, 1, 9, "c"), (0, 1, 0, 2, "u")]


def test_encoded_envelopes_round_trip(spark, sf0001):
    enc = changelog_jobs.encode_change_events(spark, sf0001)
    ch = changelog_jobs.derive_users_changes(spark, sf0001)
    payload = F.from_json("value", "payload struct<op string, before struct<email string>, after struct<email string>>")
    back = enc.select(F.col("key_id").alias("id"), payload.alias("v")).select(
        "id", "v.payload.op", F.col("v.payload.before.email").alias("before_email"),
        F.col("v.payload.after.email").alias("after_email"))
    want = ch.select("id", "op", "before_email", "after_email")
    assert back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()
    assert enc.filter(~F.col("value").contains('"phone":')).isEmpty()  # null fields are written, not dropped


def test_keyed_log_laws(spark, sf0001):
    log = changelog_jobs.write_keyed_log(spark, sf0001).toPandas()
    assert log.groupby("id")["partition"].nunique().max() == 1
    assert log["partition"].between(0, 5).all()
    for _, g in log.groupby("partition"):
        g = g.sort_values("offset")
        assert g["offset"].tolist() == list(range(len(g)))
        assert g["id"].is_monotonic_increasing


def test_unknown_operation_codes_are_upserts(spark):
    # 'x' is an invented operation code.
    row = _one(spark, [(1, "x", 10, 0, {"name": "kept"})])
    assert row.cdc_operation == "x" and row.name == "kept"
    assert _one(spark, [(1, "c", 10, 0), (1, "x", 20, 1), (1, "d", 30, 2)]) is None

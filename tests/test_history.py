"""Row history and point-in-time states on small made-up histories."""

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import history
from cdcflow.operators.flatten import valid_events
from tests.landing_rows import landing


def test_versions_end_at_the_next_event_of_any_kind(spark):
    rows = [(1, "c", 10, 0, {"name": "a"}), (1, "u", 20, 1, {"name": "b"}), (1, "d", 30, 2),
            (1, "c", 40, 3, {"name": "c"}), (2, "c", 15, 4, {"name": "z"})]
    ev = valid_events(landing(spark, rows), U)
    got = sorted((r.id, r.valid_from, r.valid_to, r.name) for r in history.row_history(ev, U).collect())
    assert got == [(1, 10, 20, "a"), (1, 20, 30, "b"), (1, 40, None, "c"), (2, 15, None, "z")]


def test_any_date_that_spark_knows_is_kept(spark):
    rows = [(1, "c", 10, 0, {"created_on": text}) if text else (1, "u", 20, 1) for text in ("9999-12-31T23:59:59Z", None)]
    ev = valid_events(landing(spark, rows), U)
    found = history.row_history(ev, U).orderBy("valid_from").selectExpr("date_format(created_on, 'yyyy-MM-dd') AS day").collect()
    assert [row.day for row in found] == ["9999-12-31", "2026-01-01"]


def test_state_as_of_ignores_later_and_timeless_events(spark):
    rows = [(1, "c", 10, 0, {"name": "a"}), (1, "u", 30, 1, {"name": "late"}), (1, "u", None, 2, {"name": "none"}),
            (2, "c", 10, 3), (2, "d", 20, 4)]
    ev = valid_events(landing(spark, rows), U)
    state = {r.id: r.name for r in history.state_as_of(ev, U, 25).collect()}
    assert state == {1: "a"}

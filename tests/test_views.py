"""Views over replicas built from small made-up histories."""

import json

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import replica, views
from cdcflow.operators.flatten import valid_events
from tests.landing_rows import users_row


def _with_phone(row, phone):
    meta, content = row
    c = json.loads(content)
    c["payload"]["after"]["phone"] = phone
    return meta, json.dumps(c)


def _replica(spark, rows):
    df = spark.createDataFrame(rows, "record_metadata string, record_content string")
    return replica.build_replica(valid_events(df, U), U)


def test_evolving_view_unions_fields(spark):
    rows = [users_row(1, "c", 10, 0), _with_phone(users_row(2, "c", 10, 1), "555-0100")]
    view = views.evolving_view(_replica(spark, rows), U)
    assert view.columns == ["id", "name", "email", "password", "created_on", "phone"]
    got = {r.id: r.phone for r in view.collect()}
    assert got == {1: None, 2: "555-0100"}


def test_evolving_view_without_new_field(spark):
    view = views.evolving_view(_replica(spark, [users_row(1, "c", 10, 0)]), U)
    assert "phone" not in view.columns


def test_replica_view_hides_markers_and_uses_image_id(spark):
    rows = [users_row(1, "c", 10, 0), users_row(2, "c", 10, 1), users_row(2, "d", 20, 2)]
    df = spark.createDataFrame(rows, "record_metadata string, record_content string")
    state = replica.build_replica(valid_events(df, U), U, keep_markers=True)
    assert state.count() == 2
    assert [r.id for r in views.replica_view(state, U).collect()] == [1]

"""Typed changes, delay sketches, daily snapshots, forgotten deletes and followed topics, on rows made up for the tests."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pytest

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import history, horizon, latency
from cdcflow.operators.flatten import valid_events
from cdcflow.streaming import topics
from tests.landing_rows import landing

LANDING = "record_metadata string, record_content string"


def typed_row(offset, before, after, declared, ts=0):
    """A landing row whose event declares (field, type, logical name) for its images."""
    fields = [{"field": f, "type": t, "name": n} for f, t, n in declared]
    schema = {"fields": [{"field": side, "fields": fields} for side in ("before", "after")]}
    payload = {"before": before, "after": after, "op": "u", "ts_ms": ts}
    meta = {"CreateTime": 86_400_000, "key": {"payload": {"id": 1}}, "partition": 0, "offset": offset, "topic": "t"}
    return json.dumps(meta), json.dumps({"schema": schema, "payload": payload})


def test_merged_percentiles_stay_within_one_percent(spark):
    draw = random.Random(4)
    delays = [int(draw.lognormvariate(6, 2)) for _ in range(20_000)]
    rows = [("t", "c", k * 30_000, k * 30_000 + d, k) for k, d in enumerate(delays)]
    events = spark.createDataFrame(rows, "table_name string, op string, ts_ms_cdc bigint, create_time_ms bigint, offset bigint")
    events = events.selectExpr("*", "0 AS partition", "offset AS row_hash", "CAST(NULL AS BIGINT) AS ts_ms_sourcedb")
    found = latency.delays_by_period(latency.hourly_delays(events)).collect()
    assert {r.grain for r in found} == {"hour", "day", "all"} and {r.lag for r in found} == {"landing"}
    for r in found:
        begin = int((r.period_start - datetime(1970, 1, 1)).total_seconds() * 1000)
        width = {"hour": 3_600_000, "day": 86_400_000, "all": 1 << 60}[r.grain]
        group = sorted(d for (_, _, ts, _, _), d in zip(rows, delays) if begin <= ts < begin + width)
        assert (r.n, r.max_ms) == (len(group), group[-1])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank, e = math.ceil(q * len(group)), math.ceil(0.01 * len(group))
            assert group[max(1, rank - e) - 1] <= value <= group[min(len(group), rank + e) - 1]


def test_each_days_snapshot_is_the_state_at_its_end(spark):
    day = 86_400_000
    rows = [(1, "c", 10, 0, {"name": "a"}), (1, "u", 2 * day + 5, 1, {"name": "b"}), (1, "d", 3 * day, 2), (2, "c", day - 1, 3), (3, "c", None, 4), (2, "u", day + 7, 5, {"name": "y"})]
    events = valid_events(landing(spark, rows + rows[:2]), U)
    found = history.daily_states(events, U, date(1970, 1, 1), date(1970, 1, 5)).collect()
    found = sorted((r.day, r.id, r.name) for r in found)
    expected = []
    for k in range(5):
        state = history.state_as_of(events, U, (k + 1) * day - 1).collect()
        expected += [(date(1970, 1, 1) + timedelta(k), r.id, r.name) for r in state]
    assert found == sorted(expected) and len(found) == 8


def replay(events, limit_ms):
    """Minute after minute, key after key: what is left and what was set aside."""
    kept, aside, newest = {}, [], None
    for minute in sorted({e["create_time_ms"] // 60_000 for e in events}):
        batch = [e for e in events if e["create_time_ms"] // 60_000 == minute]
        time = lambda e: e["create_time_ms"] if e["ts_ms_cdc"] is None else e["ts_ms_cdc"]
        place = lambda e: (-1 if e["ts_ms_cdc"] is None else e["ts_ms_cdc"], e["offset"])
        for key in {e["id"] for e in batch}:
            e = max((e for e in batch if e["id"] == key), key=place)
            if key in kept:
                kept[key] = max(kept[key], e, key=place)
            elif newest is not None and time(e) < newest - limit_ms:
                aside.append((key, e["offset"]))
            else:
                kept[key] = e
        newest = max([time(e) for e in batch] + ([] if newest is None else [newest]))
        kept = {k: e for k, e in kept.items() if e["op"] != "d" or time(e) >= newest - limit_ms}
    return sorted((k, e["offset"], e["op"]) for k, e in kept.items()), sorted(aside)


@pytest.mark.parametrize("seed", range(3))
def test_deletes_are_forgotten_behind_the_horizon(spark, seed):
    draw, events = random.Random(seed), []
    for k in range(400):
        ts = k * 20_000 + draw.randrange(30_000)
        late = draw.choice([0, 0, 0, 200_000, 2_000_000])
        events.append({"id": draw.randrange(12), "op": draw.choice("cuudd"), "ts_ms_cdc": None if draw.random() < 0.05 else ts, "create_time_ms": ts + late, "offset": k, "partition": 0})
    table = spark.createDataFrame(events, "id bigint, op string, ts_ms_cdc bigint, create_time_ms bigint, offset bigint, partition int")
    rows = horizon.merge_with_horizon(table, ["ts_ms_cdc", "offset"], 600_000).collect()
    kept = sorted((r.id, r.kept.offset, r.kept.op) for r in rows if r.kept)
    aside = sorted((r.id, e.offset) for r in rows for e in r.set_aside)
    assert (kept, aside) == replay(events, 600_000) and aside


def test_topics_with_keys_of_any_fields(spark, tmp_path):
    value = lambda op, after=None: json.dumps({"payload": {"op": op, "after": after}})
    key = lambda **fields: json.dumps({"payload": fields})
    first = [
        (key(b=2, a="x"), value("c", {"v": 1}), 1), (key(a="x", b=2), value("u", {"v": 2}), 3), (key(a="x", b=3), value("c", {"v": 3}), 2),
        (key(id=7), value("c", {}), 4), (key(id=8), value("d"), 5), (key(), value("c"), 6), (key(id=None), value("c"), 7), (None, value("c"), 8), ("no", value("c"), 9),
        (key(id=7), "{", 10), (key(id=7), json.dumps({"payload": {}}), 11),
    ]
    later = [(key(id=7), None, 12), (key(a="x", b=2), value("u", {"v": 0}), 0), (key(a="x", b=3), value("u", {"v": 4}), 13)]
    table = lambda rows: topics.keyed_records(spark.createDataFrame([(k and k.encode(), v and v.encode(), "t", 0, n) for k, v, n in rows], "key binary, value binary, topic string, partition int, offset bigint"))
    assert topics.merge_topic(table(first), f"{tmp_path}/t", "s-0")
    assert topics.merge_topic(table(later), f"{tmp_path}/t", "s-1") and not topics.merge_topic(table(later), f"{tmp_path}/t", "s-1")
    rows = topics.topic_rows(spark, ["t", "none"], str(tmp_path)).collect()
    assert sorted((r.row_key, r.offset, r.op, r.row_image) for r in rows) == [("a=x,b=2", 3, "u", '{"v":2}'), ("a=x,b=3", 13, "u", '{"v":4}')]

"""Properties over generated small histories (all rows made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cdcflow.functions.dialects import MYSQL_USERS as U
from cdcflow.operators import chains, replica
from cdcflow.operators.flatten import valid_events
from tests.landing_rows import landing

event = st.tuples(
    st.integers(1, 4),  # key
    st.sampled_from(["c", "u", "d", "r"]),
    st.one_of(st.none(), st.integers(0, 5).map(lambda t: t * 1000)),  # capture time, with ties and nulls
    st.integers(0, 3),  # log position
)


def _rows(events):
    return [(k, op, ts, off, {"pos": pos, "name": f"n{off}"}) for off, (k, op, ts, pos) in enumerate(events)]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=12), st.integers(1, 3), st.randoms())
def test_guarded_merge_equals_backfill_for_any_batching(spark, events, batches, rnd):
    rows = _rows(events)
    whole = replica.newest_state(valid_events(landing(spark, rows), U), U)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    parts = [shuffled[i::batches] for i in range(batches)]
    parts = [p for p in parts if p]
    state = replica.newest_state(valid_events(landing(spark, parts[0]), U), U)
    for p in parts[1:]:
        state = replica.merge_guarded(state, valid_events(landing(spark, p), U), U)
    cols = replica.replica_columns(U)
    assert _same(state.select(*cols), whole.select(*cols))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=10))
def test_plain_merge_in_order_equals_backfill_when_batches_follow_time(spark, events):
    rows = sorted(_rows(events), key=lambda r: ((r[2] is not None, r[2] or 0), r[4]["pos"], r[3]))
    half = len(rows) // 2
    first, second = rows[:half], rows[half:]
    whole = replica.build_replica(valid_events(landing(spark, rows), U), U)
    state = replica.build_replica(valid_events(landing(spark, first), U), U) if first else None
    if state is None:
        state = replica.build_replica(valid_events(landing(spark, second), U), U)
    else:
        state = replica.apply_changes(state, valid_events(landing(spark, second), U), U)
    cols = replica.replica_columns(U)
    assert _same(state.select(*cols), whole.select(*cols))


def test_key_chains_stop_before_repeating(spark):
    # Key changes 1 -> 2 -> 3 -> 2 (a cycle) and 7 -> 8.
    rows = [(2, "u", 10, 0, {"before_id": 1}), (3, "u", 20, 1, {"before_id": 2}),
            (2, "u", 30, 2, {"before_id": 3}), (8, "u", 10, 3, {"before_id": 7})]
    ev = valid_events(landing(spark, rows), U)
    got = {r.id: (r.final_id, r.hops) for r in chains.resolve_key_chains(ev, U).collect()}
    assert got == {1: (3, 2), 2: (3, 1), 3: (2, 1), 7: (8, 1)}

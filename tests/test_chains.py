"""Chains of key changes against a walk along each chain, on edges made up for the tests."""

import random

import pytest

from cdcflow.operators import chains


def walked(edges):
    """Follow each chain edge by edge."""
    found = {}
    for start in edges:
        seen, at = {start}, start
        while at in edges and edges[at] not in seen:
            at = edges[at]
            seen.add(at)
        found[start] = (at, len(seen) - 1)
    return found


def resolved(spark, edges):
    rows = chains.resolve_chains(spark.createDataFrame([*edges.items()], "id bigint, next_id bigint")).collect()
    assert len(rows) == len(edges)
    return {row["id"]: (row["final_id"], row["hops"]) for row in rows}


@pytest.mark.parametrize("seed", range(3))
def test_random_edges_with_chains_and_cycles(spark, seed):
    draw = random.Random(seed)
    edges = {k: draw.randrange(90) for k in draw.sample(range(90), 60 + 15 * seed)}
    edges = {k: to for k, to in edges.items() if k != to}
    assert resolved(spark, edges) == walked(edges)


def test_long_chain_beside_a_long_tail_into_a_cycle(spark):
    chain = {k: k + 1 for k in range(1000)}
    tail = {k: k + 1 for k in range(2000, 2100)} | {2100: 2090}
    assert resolved(spark, chain | tail) == walked(chain | tail)


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1000)], "id bigint, next_id bigint")
    steps, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, eager=True: steps.append(1) or checkpoint(df, eager))
    chains.resolve_chains(edges)
    assert len(steps) <= 11


def test_no_edges(spark):
    assert chains.resolve_chains(spark.createDataFrame([], "id bigint, next_id bigint")).count() == 0

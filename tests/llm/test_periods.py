import random
from fractions import Fraction

import pytest

from cdcflow.llm import periods
from tests.llm.rows import ODD, documents, prose


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def runs_by_definition(words):
    """Every stretch that keeps a period as long as it can, tried for each period and start."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q) and smallest_period(words[at : end + q]) == q:
                found.append((at, end + q - at, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made(seed):
    """Made-up words, part of them repeated with one period or with a period inside another."""
    draw = random.Random(seed)
    few = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 60))]
    unit = (few[: draw.randrange(1, 9)] * draw.randrange(1, 12) + few) if seed % 2 else few
    words = few[::-1] + unit * draw.randrange(1, 9) + unit[: draw.randrange(len(unit))]
    for _ in range(seed % 3):
        words[draw.randrange(len(words))] = "x"
    return " ".join(words) + draw.choice(["", " ", "\n"])


TEXTS = ODD + [made(k) for k in range(150)] + ["a " * 500, "a\tb\n" * 12, "a " * 23, "a " * 24, ("é ü " + "a " * 30) * 5, " ".join("ab"[bin(k).count("1") % 2] for k in range(256))]


@pytest.mark.parametrize("parts", [1, 5])
def test_finds_the_runs_that_the_definition_gives(spark, parts):
    found = documents(spark, TEXTS).repartition(parts).select("doc_id", periods.collapse("text").alias("found")).select("doc_id", "found.*").collect()
    rows = {row["doc_id"]: row for row in found}
    assert len(rows) == len(TEXTS)
    some = 0
    for k, text in enumerate(TEXTS, 1):
        words = [word.decode() for word in (text or "").encode().split()]
        expected = runs_by_definition(words)
        assert [tuple(run) for run in rows[k]["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert rows[k]["text"] == " ".join(word for i, word in enumerate(words) if i not in dropped)
        best = min(expected, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        assert (rows[k]["strongest"] and tuple(rows[k]["strongest"])) == best
        some += len(expected)
    assert some > 150


def test_a_long_period(spark):
    unit = prose(5, 4001)
    text = f"{prose(6, 10)} {unit} {unit} {unit} end"
    row = documents(spark, [text]).select(periods.collapse("text").alias("found")).select("found.*").first()
    assert [tuple(run) for run in row["runs"]] == [(10, 3 * 4001, 4001)]
    assert row["text"].split() == f"{prose(6, 10)} {unit} end".split()


def test_no_rows(spark):
    assert documents(spark, []).select(periods.collapse("text")).count() == 0

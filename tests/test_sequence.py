"""Windows over slices of a key's rows against plain pandas on small built rows, with a hot key."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cdcflow.operators import sequence


def _rows(seed=7, n=400, ties=False):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.6, 1, rng.integers(2, 30, n))  # key 1 holds most rows
    ts = rng.integers(0, 50, n).astype("float")
    ts = ts // 10 * 10 if ties else ts
    ts[rng.random(n) < 0.05] = np.nan  # some rows without a time
    v = rng.integers(0, 1000, n).astype("float")
    v[rng.random(n) < 0.1] = np.nan
    return pd.DataFrame({"k": keys, "ts": ts, "seq": np.arange(n), "v": v})


def _to_spark(spark, pdf):
    return spark.createDataFrame(pdf.replace({np.nan: None}), "k bigint, ts double, seq bigint, v double").selectExpr(
        "k", "CAST(ts AS BIGINT) AS ts", "seq", "CAST(v AS BIGINT) AS v"
    )


def _values(df, name):
    rows = {r.seq: r[name] for r in df.collect()}
    return [rows[k] for k in sorted(rows)]


def _wanted(series):
    return [None if pd.isna(v) else int(v) for v in series]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_beside_gives_what_lag_and_lead_give(spark, width):
    pdf = _rows()
    df, cut = _to_spark(spark, pdf), sequence.slices("ts", width)
    exp = pdf.sort_values(["k", "ts", "seq"], na_position="first")
    for step, before in ((1, True), (-1, False)):
        got = _values(sequence.beside(df, ["k"], ["ts", "seq"], cut, "v", "w", before), "w")
        assert got == _wanted(exp.groupby("k")["v"].shift(step).sort_index())


def test_beside_in_one_order_of_all_rows(spark):
    pdf = _rows(seed=3)
    out = sequence.beside(_to_spark(spark, pdf), [], ["seq"], sequence.slices("seq", 13), "v", "w", before=True)
    assert _values(out, "w") == [None, *_wanted(pdf["v"])[:-1]]


@pytest.mark.parametrize("width", [1, 20, 1000])
@pytest.mark.parametrize("own", [False, True])
def test_totals_over_newer_rows_leave_ties_together(spark, width, own):
    pdf = _rows(seed=11, ties=True)
    df, cut = _to_spark(spark, pdf), sequence.slices("ts", width)
    time = pdf["ts"].fillna(-1)
    newer = [pdf[(pdf.k == r.k) & ((time > t) | (own & (time == t)))]["v"] for r, t in zip(pdf.itertuples(), time)]
    assert _values(sequence.over_newer(df, ["k"], ["ts"], cut, "v", "m", "min", own), "m") == _wanted(v.min() for v in newer)
    assert _values(sequence.over_newer(df, ["k"], ["ts"], cut, "v", "s", "sum", own), "s") == _wanted(v.sum(min_count=1) for v in newer)


def test_with_position_global_and_grouped(spark):
    pdf = _rows(seed=9)
    df = _to_spark(spark, pdf)
    pos = sequence.with_position(df, ["ts desc", "seq"], "p", partitions=5).toPandas()
    exp = pdf.sort_values(["ts", "seq"], ascending=[False, True], na_position="last")
    assert pos.sort_values("p")["seq"].tolist() == exp["seq"].tolist()
    grouped = sequence.with_position(df, ["seq"], "p", partitions=5, group=["k"]).toPandas()
    for _, g in grouped.groupby("k"):
        assert g.sort_values("seq")["p"].tolist() == list(range(1, len(g) + 1))


def test_ranges_and_slices_split_a_hot_key(spark):
    df = _to_spark(spark, _rows(seed=2, n=2000))  # key 1 holds about 60% of the rows
    ranged = sequence._range(df, [F.col("k"), F.col("ts"), F.col("seq")], 8)
    sliced = df.withColumn("cut", sequence.slices("ts", 5)).repartition(8, "k", "cut")
    for dealt in (ranged, sliced):
        assert dealt.filter("k = 1").select(F.spark_partition_id()).distinct().count() > 1

"""Exact order statistics by histogram refinement against numpy."""

import numpy as np
import pandas as pd

from cdcflow.operators.quantiles import exact_rank_value


def test_lower_median_matches_sorting(spark):
    rng = np.random.default_rng(1)
    parts = []
    for g, n in [("a", 1), ("b", 2), ("c", 101), ("d", 2000)]:
        vals = rng.integers(-5_000_000_000, 5_000_000_000, n)
        if g == "d":
            vals[:1500] = 42  # one value repeated many times
        parts.append(pd.DataFrame({"g": g, "v": vals}))
    pdf = pd.concat(parts, ignore_index=True)
    df = spark.createDataFrame(pdf)
    got = {r.g: r.value for r in exact_rank_value(df, ["g"], "v", buckets=64).collect()}
    for g, part in pdf.groupby("g"):
        s = np.sort(part["v"].to_numpy())
        assert got[g] == s[(len(s) + 1) // 2 - 1]

"""Hourly summaries of replication delays, from which any span of time is reported.

A summary holds the number of delays, the largest, and a sketch of their
distribution.  Sketches merge, so days and longer spans need no delay again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.times import DAY_MS
from cdcflow.operators.audit import lag_columns
from cdcflow.operators.flatten import distinct_events
from cdcflow.operators.sequence import HOUR_MS

#: Size of a sketch; ranks are then off by about 0.2 % of the values, and exact below this number of them.
ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_GROUP = ["table_name", "op", "lag"]


def hourly_delays(events: DataFrame) -> DataFrame:
    """``table_name, op, lag, hour_ms, n, max_ms, sketch`` per hour of capture, copies of an event counted once."""
    delays = [F.struct(F.lit(name).alias("lag"), F.col(f"{name}_lag").alias("ms")) for name in ("source", "landing")]
    rows = lag_columns(distinct_events(events)).select("table_name", "op", "ts_ms_cdc", F.inline(F.array(*delays))).where("ms is not null")
    hour = (F.floor(F.col("ts_ms_cdc") / HOUR_MS) * HOUR_MS).alias("hour_ms")
    return rows.groupBy(*_GROUP, hour).agg(F.count("*").alias("n"), F.max("ms").alias("max_ms"), F.kll_sketch_agg_bigint("ms", ACCURACY).alias("sketch"))


def delays_by_period(summaries: DataFrame) -> DataFrame:
    """Number, maximum and approximate percentiles of the delays per hour, per day and for the whole time."""
    day = F.floor(F.col("hour_ms") / DAY_MS) * DAY_MS
    grains = {"hour": F.col("hour_ms"), "day": day, "all": F.lit(None).cast("bigint")}
    periods = F.inline(F.array(*(F.struct(F.lit(name).alias("grain"), start.alias("period")) for name, start in grains.items())))
    merged = summaries.select("*", day.alias("day_ms"), periods).groupBy(*_GROUP, "grain", "period").agg(
        F.timestamp_millis(F.coalesce("period", F.min("day_ms"))).alias("period_start"),
        F.sum("n").alias("n"),
        F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_bigint("sketch", ACCURACY).alias("sketch"),
    )
    values = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.select(*_GROUP, "grain", "period_start", "n", "max_ms", *values)

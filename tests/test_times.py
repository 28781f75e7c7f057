"""Time decoders give the same instants whatever the session time zone."""

from datetime import date, datetime

from pyspark.sql import functions as F

from cdcflow.functions import times


def _decode(spark):
    df = spark.createDataFrame(
        [("1769533891806990", "2025-11-21T12:20:19Z", 1772409646668)], "micros string, iso string, ms bigint"
    )
    return df.select(
        times.micros_or_text_to_ntz(F.col("micros")).alias("a"),
        times.micros_or_text_to_ntz(F.lit("2026-03-12T10:00:00.123456")).alias("b"),
        F.unix_millis(times.iso_to_timestamp(F.col("iso"))).alias("c"),
        times.utc_date(F.col("ms")).alias("d"),
    ).first()


def test_decoders_ignore_the_session_time_zone(spark):
    utc = _decode(spark)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _decode(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert utc.a == datetime(2026, 1, 27, 17, 11, 31, 806990)
    assert utc.b == datetime(2026, 3, 12, 10, 0, 0, 123456)
    assert utc.c == 1763727619000
    assert utc.d == date(2026, 3, 2)

"""Time encodings found in change events.

* Epoch milliseconds (``ts_ms``, ``CreateTime``): ``timestamp_millis``.
* ISO-8601 text with a zone (MySQL ``created_on``): a cast to ``timestamp``.
* PostgreSQL ``created_on``: an integer of epoch microseconds in older events
  and zone-less ``YYYY-MM-DDTHH:MM:SS.ffffff`` text in newer ones.  Both become
  ``timestamp_ntz`` without consulting the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def iso_to_timestamp(text: Column) -> Column:
    """ISO-8601 text (``...Z`` or with an offset) as an absolute timestamp; bad text is null."""
    return text.try_cast("timestamp")


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds as a zone-less timestamp (UTC wall clock)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def micros_or_text_to_ntz(text: Column) -> Column:
    """Integer text is epoch microseconds; other text is a zone-less timestamp."""
    return F.when(text.rlike(_INTEGER), micros_to_ntz(text.try_cast("bigint"))).otherwise(
        text.try_cast("timestamp_ntz")
    )


def unix_millis_now(clock_ms: int | None = None) -> Column:
    """Apply time in epoch milliseconds; a fixed clock can be injected for repeatable runs."""
    if clock_ms is not None:
        return F.lit(int(clock_ms)).cast("bigint")
    return F.unix_millis(F.current_timestamp())


DAY_MS = 86_400_000


def utc_date(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond value (independent of the session time zone)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / DAY_MS).cast("int"))


def utc_date_of(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return utc_date(F.unix_millis(ts))

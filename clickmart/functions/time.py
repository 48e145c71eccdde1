"""Time conversions shared by the staging and session models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_SECOND = 1_000


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds (UTC) as an instant, millisecond precision kept."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` rounded half up to an int.

    Computed on integer microseconds, so 2.5 s gives 3 and 1.499 s gives 1;
    a floating cast would truncate.  The difference is never negative where
    it is used (end is not before start).
    """
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor((diff + MICROS_PER_SECOND // 2) / F.lit(MICROS_PER_SECOND)).cast("int")


def whole_seconds_between_millis(start_ms: Column, end_ms: Column) -> Column:
    """Same rounding for two epoch-millisecond longs."""
    return F.floor((end_ms - start_ms + MILLIS_PER_SECOND // 2) / F.lit(MILLIS_PER_SECOND)).cast("int")

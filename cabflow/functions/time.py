"""Time expressions over zone-free timestamps.

``date_trunc`` returns a zoned timestamp, so results are cast back to
``timestamp_ntz``; with the session zone pinned to UTC this is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(ts: Column, unit: str) -> Column:
    """Truncates to ``hour``, ``day``, ``month`` or ``year``, as ``timestamp_ntz``."""
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zone-free timestamp (fractions dropped)."""
    return F.unix_timestamp(ts.cast("timestamp"))


def trip_duration(start: Column, end: Column, unit: str = "seconds") -> Column:
    """Difference of whole epoch seconds in seconds (bigint), minutes or hours (double).

    May be negative; null if either time is null.  Computed on whole seconds, so a
    trip from 00:00:00.9 to 00:00:01.1 lasts one second.
    """
    seconds = epoch_seconds(end) - epoch_seconds(start)
    divisor = {"seconds": None, "minutes": 60.0, "hours": 3600.0}[unit]
    return seconds if divisor is None else seconds / F.lit(divisor)


def calendar_date(ts: Column) -> Column:
    return F.to_date(ts)


def month_range(start: Column, end: Column) -> Column:
    """Every month start from the start's month to the end's, both included.

    A reversed range gives an empty array instead of an error.
    """
    a, b = F.trunc(start, "MM"), F.trunc(end, "MM")
    return F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def ntz(value) -> Column:
    """A zone-free timestamp literal.

    Python datetimes become zoned literals, which would make Spark cast the
    zone-free column instead and keep the comparison out of the Parquet scan; a
    zone-free literal keeps ``col >= literal`` on the bare column, so it is pushed
    down.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")

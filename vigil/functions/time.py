"""Timestamp expressions for zone-less (``timestamp_ntz``) columns.

Every expression here is independent of the session time zone.  Spark's
``timestamp_diff`` and ``date_trunc`` pass zone-less values through the
session zone, which moves a wall-clock time that falls in a daylight-saving
gap by an hour.  So differences come from subtracting two zone-less
timestamps (an exact day-time interval), shifts add day-time intervals,
and truncation rebuilds the timestamp from its own fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Exact signed seconds from ``earlier`` to ``later`` (decimal, microsecond precision)."""
    return (_col(later) - _col(earlier)).cast("interval second").cast("decimal(20,6)")


def hours_between(earlier: Column | str, later: Column | str) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double."""
    return (seconds_between(earlier, later) / F.lit(3600)).cast("double")


def truncate_to_second(c: Column | str) -> Column:
    """Drop the fraction of a second of a zone-less timestamp."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def truncate_to_hour(c: Column | str) -> Column:
    """Truncate a zone-less timestamp to its clock hour."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def shift_hours(c: Column | str, hours: Column | int) -> Column:
    """``c - hours`` hours (``hours`` may be a column)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return _col(c) - F.make_dt_interval(F.lit(0), h, F.lit(0), F.lit(0))


def bins_back(event: Column | str, anchor: Column | str, bin_hours: int = 1) -> Column:
    """Index of the bin holding ``event``, counted backwards from ``anchor``.

    Bin ``b`` holds ``anchor - (b+1)w < event <= anchor - b*w`` for width
    ``w``: an event at the anchor is in bin 0, one exactly ``w`` old in bin
    1.  The floor (not truncation) keeps events after the anchor negative.
    """
    return F.floor(seconds_between(event, anchor) / F.lit(3600 * bin_hours)).cast("int")

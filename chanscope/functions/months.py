"""Monthly collection windows anchored at each channel's own start time.

Boundary ``i`` is ``start + i`` calendar months, each computed from ``start`` with
the day clamped to the end of the month (start 2024-01-31 gives Feb 29, Mar 31,
Apr 30).  Spark's ``window()`` only knows fixed-length windows, so the window of a
timestamp is computed arithmetically instead of with a range join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(ts: Column, months: Column) -> Column:
    """``ts`` plus a whole number of calendar months, day clamped to month end."""
    return ts + F.make_ym_interval(F.lit(0), months.cast("int"))


def month_difference(later: Column, earlier: Column) -> Column:
    """Calendar-month difference of two timestamps, ignoring days and times."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def window_index(start: Column, ts: Column) -> Column:
    """Index ``k`` with ``start + k months <= ts < start + (k + 1) months`` (ts >= start)."""
    k = month_difference(ts, start)
    return F.when(add_months(start, k) > ts, k - 1).otherwise(k)


def last_window_index(start: Column, now: Column) -> Column:
    """Largest ``i`` with ``start + i months < now`` (for start < now)."""
    k = month_difference(now, start)
    return F.when(add_months(start, k) < now, k).otherwise(k - 1)

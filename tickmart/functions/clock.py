"""Column expressions for UTC dates and the 12-hour schedule.

All calculations use epoch microseconds, so results are independent of the session time zone
and daylight saving time. A *run* is a scheduled time, 00:00 or 12:00 UTC,
numbered from the epoch.
"""

from __future__ import annotations

import heapq
from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
RUN_INTERVAL = 12 * HOUR

_EPOCH = date(1970, 1, 1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as days since the epoch."""
    return floor_div(F.unix_micros(timestamp), DAY)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_day(timestamp))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return a timestamp's calendar date in ``time_zone``."""
    return utc_date(
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )


def ntz_to_utc(ntz_col: str) -> Column:
    """Interpret a timezone-naive timestamp column as UTC."""
    return F.concat(F.col(ntz_col).cast("string"), F.lit("Z")).cast("timestamp")


def add_micros(timestamp: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def run_at_or_before(timestamp: Column | str) -> Column:
    """Return the number of the last run at or before a timestamp."""
    return floor_div(F.unix_micros(timestamp), RUN_INTERVAL)


def run_at_or_after(timestamp: Column | str) -> Column:
    """Return the number of the first run at or after a timestamp."""
    return floor_div(F.unix_micros(timestamp) + (RUN_INTERVAL - 1), RUN_INTERVAL)


def run_time(run_number: Column) -> Column:
    """Return the scheduled timestamp for a run number."""
    return F.timestamp_micros(run_number * RUN_INTERVAL)


def is_on_schedule(timestamp: Column | str) -> Column:
    """Check whether a timestamp matches a scheduled run to the microsecond."""
    return F.unix_micros(timestamp) % RUN_INTERVAL == 0


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer in ``[start, end]``, or no rows if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def in_time_range(timestamp_col: str, start_micros: int, end_micros: int) -> Column:
    """Build an inclusive range filter from epoch microseconds that supports predicate pushdown."""
    return F.col(timestamp_col).between(
        F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    )


def date_pruning_filter(
    timestamp_col: str, dates: Collection[date], max_gaps: int = 16
) -> Column:
    """Build a file-pruning predicate that matches all timestamps on the given UTC dates.

    To keep it small, only the ``max_gaps`` widest gaps are excluded, so other dates may also match.
    """
    days = sorted((day - _EPOCH).days for day in dates)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        heapq.nlargest(max_gaps, gaps, key=lambda gap: gap[1] - gap[0])
    )
    range_starts = days[:1] + [next_day for _, next_day in widest_gaps]
    range_ends = [prev_day for prev_day, _ in widest_gaps] + days[-1:]
    predicate = F.lit(False)
    for start_day, end_day in zip(range_starts, range_ends):
        predicate |= in_time_range(
            timestamp_col, start_day * DAY, (end_day + 1) * DAY - 1
        )
    return predicate

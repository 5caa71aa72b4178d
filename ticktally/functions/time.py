"""Epoch-aligned time arithmetic on microseconds, independent of the session zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Report ticks of the bundled workload: the 7-day span starting 2026-02-03 UTC.
REPORT_START = datetime(2026, 2, 3, tzinfo=timezone.utc)
REPORT_END = datetime(2026, 2, 10, tzinfo=timezone.utc)


def epoch_seconds(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that contains ``ts``."""
    step = seconds * MICROS
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index k of the bucket [k*seconds, (k+1)*seconds) containing ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


class TickGrid:
    """Report ticks: multiples of ``interval_s`` after ``start``, up to ``end``.

    A tick T sees everything with a timestamp strictly before T. The first
    tick at which a row with timestamp ts is visible has index
    floor(ts / interval) + 1; rows before the first tick are all visible there.
    """

    def __init__(self, interval_s: int, start: datetime = REPORT_START,
                 end: datetime = REPORT_END):
        if interval_s is None or interval_s <= 0:
            raise ValueError("report interval must be positive")
        self.interval_s = int(interval_s)
        self.first = epoch_seconds(start) // self.interval_s + 1
        self.last = epoch_seconds(end) // self.interval_s

    @classmethod
    def between(cls, interval_s: int, first: int, last: int) -> "TickGrid":
        """Ticks with indexes first..last (tick k is at k * interval_s)."""
        grid = cls(interval_s)
        grid.first, grid.last = int(first), int(last)
        return grid

    @property
    def empty(self) -> bool:
        return self.last < self.first

    def tick_ts(self, index: Column) -> Column:
        return F.timestamp_seconds(index * F.lit(self.interval_s))

    def visible_from(self, ts: Column) -> Column:
        """Index of the first tick that sees ``ts`` (clamped to the first tick)."""
        return F.greatest(bucket_index(ts, self.interval_s) + 1,
                          F.lit(self.first).cast("long"))

    def indexes(self) -> Column:
        """Array of all tick indexes, to explode per key."""
        return F.sequence(F.lit(self.first).cast("long"), F.lit(self.last).cast("long"))

    def index_at_or_before(self, ts: Column) -> Column:
        """Index of the last tick T with T <= ts."""
        return bucket_index(ts, self.interval_s)

"""Time arithmetic on epoch-millisecond ``bigint`` columns.

Windows are epoch-aligned and half-open.  The window of ``t`` starts at
``t - pmod(t, size)``, which floors toward minus infinity, so negative
timestamps land in the window that contains them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smokesignal.functions.util import as_col

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def window_start(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` that holds ``ts``."""
    t = as_col(ts)
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def window_end(ts: str | Column, size_ms: int) -> Column:
    """End (exclusive) of the epoch-aligned window of ``size_ms`` holding ``ts``."""
    return window_start(ts, size_ms) + F.lit(size_ms).cast("bigint")


def sliding_window_starts(ts: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``ts``.

    A window starts every ``slide_ms`` and lasts ``size_ms``; with a size that
    is a multiple of the slide each time lies in ``size_ms / slide_ms`` windows.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    last = window_start(ts, slide_ms)
    first = last - F.lit(size_ms - slide_ms).cast("bigint")
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def event_time(ts_ms: str | Column) -> Column:
    """Epoch milliseconds as a Spark ``timestamp`` for watermarks and windows."""
    return F.timestamp_millis(as_col(ts_ms))


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a zone-less timestamp, rounded down.

    The difference is taken between two ``timestamp_ntz`` values, so the
    session time zone plays no part.
    """
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), as_col(ts)
    )
    return floor_div(micros, 1000)


def floor_div(value: str | Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on ``bigint``."""
    v = as_col(value)
    d = F.lit(divisor).cast("bigint")
    return ((v - F.pmod(v, d)).cast("decimal(20,0)") / d).cast("bigint")


def utc_day(ts_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session zone."""
    return F.date_from_unix_date(floor_div(ts_ms, MS_PER_DAY).cast("int"))

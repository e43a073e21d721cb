"""Scalar column expressions.

None of them depends on ``spark.sql.session.timeZone``: local calendar days are
computed from epoch seconds shifted by the zone's offset at that instant, and
day boundaries are passed to Spark as absolute instants, so the same job gives
the same answer under any session zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def snapshot_instant(ts: Column | str) -> Column:
    """A snapshot's instant: its timestamp cut to whole seconds.

    Some snapshots carry a sub-second part on a few rows; cutting makes all rows
    of one snapshot share one instant.
    """
    return F.date_trunc("second", F.col(ts) if isinstance(ts, str) else ts)


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / _SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def local_day_bounds(start: dt.date, end: dt.date, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """The instants of local midnight on ``start`` and on the day after ``end``.

    Rows with ``lo <= ts < hi`` fall on the local days ``start..end``.  Each
    midnight is converted on its own, so a day that is not 24 hours long is
    still bounded correctly.  A plain range on the stored column reaches the
    Parquet reader as a pushed filter.
    """
    zone = ZoneInfo(tz)
    lo = dt.datetime.combine(start, dt.time(0), tzinfo=zone)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(0), tzinfo=zone)
    return lo.astimezone(dt.timezone.utc), hi.astimezone(dt.timezone.utc)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on the binary value.

    ``1.015`` is stored as ``1.01499...`` and becomes ``1.01``, as in pandas and
    numpy; Spark's ``round`` and ``bround`` work on the decimal text and give
    ``1.02``.
    """
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def try_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null for a null or zero divisor."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def shorten_text(value: Column, limit: int = 20, keep: int = 17) -> Column:
    """A string longer than ``limit`` characters becomes its first ``keep`` plus '...'."""
    return F.when(F.length(value) > limit, F.concat(F.substring(value, 1, keep), F.lit("..."))).otherwise(value)


def band_predicate(value: Column, lower, upper, closed_upper: bool) -> Column:
    """Whether ``value`` falls in one band."""
    cond = value >= F.lit(lower)
    if upper is not None:
        cond = cond & ((value <= F.lit(upper)) if closed_upper else (value < F.lit(upper)))
    return cond

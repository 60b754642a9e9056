"""Time arithmetic on timestamps without a time zone."""

from pyspark.sql import Column, functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, exactly."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def within_minutes(earlier: Column | str, later: Column | str, minutes: int) -> Column:
    """``later - earlier <= minutes`` compared exactly, not in whole seconds."""
    return _col(later) <= _col(earlier) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))

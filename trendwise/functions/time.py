"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Seconds from the epoch that count as an event time, before or after 1970.
# A timestamp holds a little more, which leaves room for window bounds.
TIME_LIMIT_S = 9_223_000_000_000


def is_event_time(epoch_s: Column | str) -> Column:
    """Whether epoch seconds can be an event time (about 292,000 years around 1970)."""
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return epoch_s.between(-TIME_LIMIT_S, TIME_LIMIT_S)


def epoch_to_time(epoch_s: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant; no time zone is applied).

    Seconds that a timestamp cannot hold give null instead of failing the job.
    Rows with such times count in no window.
    """
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.timestamp_micros(F.try_multiply(epoch_s, F.lit(1_000_000)))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column, negatives included."""
    below = (value < 0) & (value % divisor != 0)
    return F.call_function("div", value, F.lit(divisor)) - F.when(below, F.lit(1)).otherwise(F.lit(0))


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone.

    The instant is rebuilt as a zone-less timestamp by adding its epoch
    microseconds to 1970-01-01 00:00, so ``date_format`` applies no offset.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    utc_wall_clock = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, pattern)


def utc_date(epoch_s: Column | str) -> Column:
    """Calendar day (UTC) of an epoch-seconds column."""
    epoch_s = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.date_from_unix_date(floor_div(epoch_s, 86400).cast("int"))

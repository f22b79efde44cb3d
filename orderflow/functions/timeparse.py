"""Event-time parsing and time bucketing, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, time, an optional fraction of
# up to 6 digits and an optional 'Z' or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to an instant; text without an offset is UTC.

    Anything outside the accepted form, impossible dates and NULL give NULL
    (never an error, even under ANSI mode).
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def floor_time(ts: Column, micros: int) -> Column:
    """Truncate an instant to a multiple of ``micros`` since the epoch (UTC-aligned)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant given as a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def instant_or_now(value: dt.datetime | str | None) -> Column:
    """A fixed instant, or the query's current time when ``value`` is None."""
    return F.current_timestamp() if value is None else utc_literal(value)

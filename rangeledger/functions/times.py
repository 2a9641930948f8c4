"""Date and time helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(dt: datetime) -> datetime:
    """Truncate ``dt`` to midnight UTC."""
    return to_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return (to_utc(dt) - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        microseconds=1
    )


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Inverse of :func:`to_epoch_micros`."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.lit(to_utc(dt))


def day_of(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def month_of(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp_col), "month")


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}))")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp for listings as ``yyyy-MM-dd  HH:mm``, with two spaces between date and time."""
    second_of_day = f"pmod(unix_seconds({timestamp_col}), 86400)"
    time_of_day = F.expr(
        f"format_string('  %02d:%02d', {second_of_day} div 3600, {second_of_day} % 3600 div 60)"
    )
    return F.concat(day_of(timestamp_col).cast("string"), time_of_day)

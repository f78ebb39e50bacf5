"""Timestamp arithmetic and formatting that are independent of the session time zone.

Spark's ``to_date``, ``date_trunc`` and timestamp subtraction all use the session time zone. These
functions use epoch microseconds instead, and take a time zone only where local time is needed.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE

TimeColumn = Column | str

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    value = value.cast("long")
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: TimeColumn, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return F.timestamp_micros(index.cast("long") * to_micros(period))


def shift_timestamp(timestamp: TimeColumn, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an elapsed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: TimeColumn, end: TimeColumn) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_within_gap(start: TimeColumn, end: TimeColumn, max_gap: timedelta) -> Column:
    """Return whether ``end`` is at most ``max_gap`` after ``start``."""
    return micros_between(start, end) <= to_micros(max_gap)


def hour_start(timestamp: TimeColumn) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def utc_day(timestamp: TimeColumn) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_date(timestamp: TimeColumn) -> Column:
    """Format the UTC date as ``yyyy-MM-dd``."""
    return utc_day(timestamp).cast("string")


def utc_week(timestamp: TimeColumn) -> Column:
    """Return the Monday of the UTC week as a date."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: TimeColumn) -> Column:
    """Return the first day of the UTC month as a date."""
    return F.trunc(utc_day(timestamp), "month")


def local_day(timestamp: TimeColumn, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date in ``zone``."""
    return utc_day(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: TimeColumn, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in ``zone``."""
    return F.pmod(
        period_index(F.from_utc_timestamp(timestamp, zone), HOUR), F.lit(24)
    ).cast("int")


def local_weekday(timestamp: TimeColumn, zone: str = LOCAL_ZONE) -> Column:
    """Return the ISO weekday in ``zone``, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(local_day(timestamp, zone)) + 1


def is_local_weekend(timestamp: TimeColumn, zone: str = LOCAL_ZONE) -> Column:
    """Return whether ``timestamp`` falls on a Saturday or Sunday in ``zone``."""
    return local_weekday(timestamp, zone) >= 6


def local_midnight(date: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at which ``date`` starts in ``zone``."""
    return F.to_utc_timestamp(period_start(F.unix_date(date), DAY), zone)


def utc_offset_minutes(timestamp: TimeColumn, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC offset of ``zone`` at ``timestamp`` in minutes; positive if ahead of UTC."""
    offset_micros = micros_between(timestamp, F.from_utc_timestamp(timestamp, zone))
    return floor_div(offset_micros, to_micros(MINUTE)).cast("int")


def format_local_timestamp(timestamp: TimeColumn, zone: str = "UTC") -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", local_seconds, epoch).cast("string")

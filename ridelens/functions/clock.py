"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to the second."""
    return add_micros(ts, -_micros_into_period(ts, SECOND))


def hour_start(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the hour."""
    return add_micros(ts, -_micros_into_period(ts, HOUR))


def utc_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        ((F.unix_micros(ts) - _micros_into_period(ts, DAY)) / DAY).cast("int")
    )


def hour_of_day(ts: Column | str = "ts") -> Column:
    """Return the hour of the day, from 0 to 23."""
    return _units_into_period(ts, HOUR, DAY)


def day_of_week(ts: Column | str = "ts") -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(ts)) + 1


def is_weekend(ts: Column | str = "ts") -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return day_of_week(ts) > 5


def hour_starts_for_date(date: Column | str) -> Column:
    """Return an array with the start timestamp of each of the 24 hours in ``date``."""
    midnight = F.unix_date(date).cast("long") * DAY
    return F.transform(
        F.sequence(midnight, midnight + (DAY - HOUR), F.lit(HOUR)),
        lambda x: F.timestamp_micros(x),
    )


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    time_fields = [(HOUR, DAY), (MINUTE, HOUR), (SECOND, MINUTE)]
    padded = [
        F.lpad(_units_into_period(ts, unit, period).cast("string"), 2, "0")
        for unit, period in time_fields
    ]
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.concat_ws(":", *padded))


def parse_utc(text: Column) -> Column:
    """Parse a timestamp in the format of :func:`format_utc`; return null for other formats or invalid timestamps."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def _micros_into_period(ts: Column | str, period: int) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(period))


def _units_into_period(ts: Column | str, unit: int, period: int) -> Column:
    return (_micros_into_period(ts, period) / unit).cast("int")

"""UTC date and time expressions, computed from epoch time so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 60) * 60)


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp as 24-hour ``HH:MM:SS``, truncating fractional seconds."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(_DAY_SECONDS))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6

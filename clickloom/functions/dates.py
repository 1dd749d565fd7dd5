"""Date and timestamp expressions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    date_format,
    date_sub,
    expr,
    lit,
    pmod,
    rlike,
    substring,
    unix_date,
    weekday,
    when,
)

from clickloom.config import SITE_TIME_ZONE

# Durations in microseconds, the unit of event_timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EIGHT_DIGITS = r"^(?!0000)[0-9]{8}\z"


def parse_day(text: Column | str) -> Column:
    """Parse a YYYYMMDD string, returning null unless it is exactly eight digits and a valid date."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(rlike(text, lit(_EIGHT_DIGITS)), iso_date.try_cast("date"))


def format_date(day: Column | str) -> Column:
    """Format a date as YYYYMMDD."""
    return date_format(day, "yyyyMMdd")


def utc_time(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_time(utc_timestamp: Column | str, zone: str = SITE_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def iso_day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def slice_start(micros: Column, slice_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of `slice_micros`."""
    return micros - pmod(micros, lit(slice_micros))


def day_number(micros: Column | str) -> Column:
    """Convert epoch microseconds to UTC days since the Unix epoch."""
    return unix_date(
        utc_time(col(micros) if isinstance(micros, str) else micros).cast("date")
    )

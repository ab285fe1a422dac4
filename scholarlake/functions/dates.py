"""Publication date parsing and UTC conversions independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_substr,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400

# Matches a year, a year and month, or a full date optionally followed by a time.
_LEADING_DATE = r"^\s*(?!0000)\d{4}(?:-\d\d?-\d\d?(?=[T ])|(?:-\d\d?){0,2}(?=\s*\z))"


def parse_date(text: Column | str) -> Column:
    """Parse YYYY, YYYY-M or YYYY-M-D as a date; return null for other formats or invalid dates."""
    return regexp_substr(text, lit(_LEADING_DATE)).try_cast("date")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return month_of(utc_day(instant))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)

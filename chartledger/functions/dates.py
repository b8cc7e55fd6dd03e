"""Strict date parsing and calendar arithmetic independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day from year 0001 on. A plain cast would also accept "2020" or "2020-01-05T10:00".
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_date(text: Column) -> Column:
    """Parse the entire string as a date; return null if it is malformed or not a valid date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(instant).cast("date")


def month_number(date_col: Column | str) -> Column:
    """Return months since the start of year 0, for computing calendar-month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in whole years on `as_of`, or null if `birth_date` is null or later."""
    is_before_birthday = F.month(birth_date) * 100 + F.day(birth_date) > F.month(
        as_of
    ) * 100 + F.day(as_of)
    return F.when(
        birth_date <= as_of,
        F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int"),
    )

"""Date arithmetic on the feed's timezone-naive strings, independent of the session time zone.

A *timestamp string* (``stamp``) has the format ``yyyy-MM-dd_HH-mm-ss``. A *month number* counts
months from January of year 0, so that month ranges can be compared and measured as integers.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    unix_date,
    when,
)

TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
SECONDS_PER_DAY = 86_400

# Reject the year 0000, which Spark accepts although it is not a valid calendar year.
_DATE_PATTERN = r"\A(?!0000)(\d{4}-\d{2}-\d{2})"
_TIME_PATTERN = r"_(?:[01]\d|2[0-3])-[0-5]\d-[0-5]\d\z"
_DATE_PARTS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d{2})",
    "dd": r"(?<day>\d{2})",
}


def leading_date(text: Column) -> Column:
    """Parse a leading ISO date, alone or followed by "T" or a space. Return null for invalid input."""
    return regexp_extract(text, _DATE_PATTERN + r"(?:[T ]|\z)", 1).try_cast("date")


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date that exactly matches a format such as ``dd/MM/yyyy``. Return null for invalid input."""
    tokens = re.findall("yyyy|MM|dd|.", checked_date_format(date_format))
    pattern = rf"\A{''.join(_DATE_PARTS.get(token) or re.escape(token) for token in tokens)}\z"
    return when(
        text.rlike(pattern),
        leading_date(regexp_replace(text, pattern, "${year}-${month}-${day}")),
    )


def checked_date_format(date_format: str) -> str:
    """Validate and return a date format.

    Raise ``ValueError`` unless it contains ``yyyy``, ``MM`` and ``dd`` once each and no other letters.
    """
    if sorted(re.findall("yyyy|MM|dd|[A-Za-z]", date_format)) != sorted(_DATE_PARTS):
        raise ValueError(f"{date_format!r} is not made of yyyy, MM, dd and separators")
    return date_format


def stamp_date(stamp: Column) -> Column:
    """Extract the date from a timestamp string. Return null for invalid input."""
    return regexp_extract(stamp, _DATE_PATTERN + _TIME_PATTERN, 1).try_cast("date")


def timestamp_to_seconds(stamp: Column) -> Column:
    """Convert a timestamp string to epoch seconds, assuming 24-hour days. Return null for invalid input."""
    hour, minute, second = (
        substring(stamp, start, 2).try_cast("long") for start in (12, 15, 18)
    )
    epoch_days = unix_date(stamp_date(stamp)).cast("long")
    return epoch_days * SECONDS_PER_DAY + hour * 3600 + minute * 60 + second


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp string. Inverse of :func:`timestamp_to_seconds`."""
    day = date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
    second_of_day = pmod(seconds, lit(SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    time_str = concat_ws(
        "-", *(lpad(part.cast("string"), 2, "0") for part in time_parts)
    )
    return concat(day.cast("string"), lit("_"), time_str)


def extract_timestamp_month(stamp: Column) -> Column:
    """Extract the ``yyyy-MM`` prefix without validation, so that malformed timestamps still have a month."""
    return substring(stamp, 1, 7)


def current_timestamp_string() -> str:
    """Return the current local time as a timestamp string."""
    return datetime.now().strftime(TIMESTAMP_FORMAT)


def checked_stamp(stamp: str) -> str:
    """Return ``stamp`` if it is a valid timestamp string, otherwise raise ``ValueError``."""
    if datetime.strptime(stamp, TIMESTAMP_FORMAT).strftime(TIMESTAMP_FORMAT) != stamp:
        raise ValueError(f"{stamp!r} is not written as yyyy-MM-dd_HH-mm-ss")
    return stamp


def month_number(day: Column) -> Column:
    """Convert a date column to a month number."""
    return F.year(day) * 12 + F.month(day) - 1


def format_month_number(month: Column) -> Column:
    """Format a column of month numbers as ``yyyy-MM``."""
    year = lpad(floor(month / 12).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad((month % 12 + 1).cast("string"), 2, "0"))


def month_range(start: Column, end: Column) -> Column:
    """Return the month numbers from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    return when(start <= end, sequence(start, end))


def date_to_month_number(day: date) -> int:
    """Convert a Python date to a month number."""
    return day.year * 12 + day.month - 1


def month_number_to_string(month: int) -> str:
    """Format a month number as ``yyyy-MM``."""
    return f"{month // 12:04d}-{month % 12 + 1:02d}"

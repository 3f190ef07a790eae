"""Date expressions that are independent of the session time zone and locale."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwing.functions.parsing import read_clock_time

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "yyyy-dd-MM"

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Regex for the valid values of each numeric field in a datetime format.
_PART_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"(?:0[1-9]|1[0-2])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(
    text: Column, fmt: str = ISO_DATE_FORMAT, *fallback_formats: str
) -> Column:
    """Parse a date using the first format that matches exactly, or return null if none does.

    Formats are Spark datetime patterns. Leading and trailing spaces are ignored, and invalid days
    do not roll over into the next month.
    """
    trimmed = F.trim(text)
    return F.coalesce(
        *(
            F.when(
                trimmed.rlike(_format_to_regex(date_fmt)),
                F.try_to_date(trimmed, date_fmt),
            )
            for date_fmt in (fmt, *fallback_formats)
        )
    )


def parse_timestamp(text: Column, fmt: str) -> Column:
    """Parse a ``timestamp_ntz`` like :func:`parse_date`, using midnight for date-only formats."""
    if fmt == TIMESTAMP_FORMAT:
        return read_clock_time(F.trim(text))
    return F.when(
        parse_date(text, fmt).isNotNull(), F.to_timestamp_ntz(F.trim(text), F.lit(fmt))
    )


def _format_to_regex(fmt: str) -> str:
    """Build a regex that matches every valid date in the given format.

    It rejects signed and five-digit years, and filters out most strings that would make the date
    parser throw and catch an exception internally.
    """
    tokens = re.findall(r"'[^']*'|\[.*\]|y+|M+|d+|H+|m+|s+|[A-Za-z]+|.", fmt)
    patterns = (
        _PART_PATTERNS.get(
            token, ".*" if len(token) > 1 or token.isalpha() else re.escape(token)
        )
        for token in tokens
    )
    return rf"\A{''.join(patterns)}\z"


def weekday_name(date_col: Column) -> Column:
    """Return the full English weekday name of a date or timestamp."""
    return F.lit(WEEKDAYS)[F.weekday(date_col)]


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. A cast would apply the session time zone and DST."""
    return F.timestamp_seconds((timestamp_ntz - F.expr(_EPOCH)).cast("decimal(18, 6)"))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``; the inverse of :func:`ntz_to_timestamp`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))

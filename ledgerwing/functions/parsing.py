"""Strict parsers from strings to typed values. Invalid input returns null and never raises.

A plain cast is too lenient for feed data: it accepts ``NaN``, ``12d``, padded numbers and
partial timestamps. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

INTEGER = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Metadata for a bigint field whose values are formatted as decimals, e.g. 20017.0.
DROP_FRACTION = {"drop_fraction": True}


def read_int(text: Column) -> Column:
    """Parse an optional sign followed by digits as a 32-bit integer."""
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def read_bigint(text: Column) -> Column:
    """Parse an optional sign followed by digits as a 64-bit integer."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def read_double(text: Column) -> Column:
    """Parse a finite double, using ``.`` as the decimal separator."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer_part(text: Column) -> Column:
    """Truncate a decimal string to a bigint. Plain decimal notation stays exact beyond 2^53."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN), integer_part.try_cast("bigint")
    ).otherwise(read_double(text).try_cast("bigint"))


def read_clock_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    "string": lambda text: text,
    "int": read_int,
    "bigint": read_bigint,
    "double": read_double,
    "timestamp_ntz": read_clock_time,
}


def parse_field(text: Column, field: StructField) -> Column:
    """Parse a string as the field's type; types with no strict parser use Spark's lenient cast."""
    if DROP_FRACTION.items() <= field.metadata.items():
        return parse_integer_part(text)
    parser = _PARSERS.get(field.dataType.simpleString())
    return parser(text) if parser else text.try_cast(field.dataType)


def is_malformed(text: Column, parsed_value: Column, field: StructField) -> Column:
    """Check whether ``text`` is malformed, given its ``parsed_value`` from :func:`parse_field`.

    For ``DROP_FRACTION`` fields, a decimal is well-formed even if its integer part overflows.
    """
    parse_failed = text.isNotNull() & parsed_value.isNull()
    if DROP_FRACTION.items() <= field.metadata.items():
        return parse_failed & read_double(text).isNull()
    return parse_failed

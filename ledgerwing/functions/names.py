"""Helpers for building columns from exact names, SQL expressions and sort specifications."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str
SortOrder = str | Sequence[Column | str]

_SORT_KEY_PATTERN = re.compile(
    r"\s*(?P<name>`(?:[^`]|``)+`|[\w.]+)"
    r"(?:\s+(?P<direction>asc|desc))?"
    r"(?:\s+nulls\s+(?P<nulls>first|last))?\s*",
    re.IGNORECASE,
)
_COMMA_OUTSIDE_BACKTICKS = re.compile(r",(?=(?:[^`]*`[^`]*`)*[^`]*\Z)")
_SORT_FUNCTIONS = {
    ("asc", ""): F.asc,
    ("asc", "first"): F.asc_nulls_first,
    ("asc", "last"): F.asc_nulls_last,
    ("desc", ""): F.desc,
    ("desc", "first"): F.desc_nulls_first,
    ("desc", "last"): F.desc_nulls_last,
}


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dashes, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name; dots are literal, not struct field access."""
    return F.col(quote(name))


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column, passing existing Columns through unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def parse_sort_keys(order_by: SortOrder) -> list[Column]:
    """Build sort keys from Columns or strings such as ``"flights desc, name asc nulls last"``.

    ``F.expr("flights desc")`` does not work here: it parses ``desc`` as an alias and sorts
    ascending. By default, nulls come first in ascending order and last in descending order.
    """
    sort_keys = []
    for item in [order_by] if isinstance(order_by, str) else order_by:
        if isinstance(item, str):
            sort_keys.extend(
                _parse_sort_key(spec) for spec in _COMMA_OUTSIDE_BACKTICKS.split(item)
            )
        else:
            sort_keys.append(item)
    return sort_keys


def _parse_sort_key(spec: str) -> Column:
    match = _SORT_KEY_PATTERN.fullmatch(spec)
    if match is None:
        raise ValueError(
            f"Expected 'column [asc|desc] [nulls first|last]', got {spec!r}"
        )
    direction = match["direction"] or "asc"
    null_order = match["nulls"] or ""
    return _SORT_FUNCTIONS[direction.lower(), null_order.lower()](match["name"])

"""Select, derive, rename and drop columns.

Column names match case-insensitively and may contain spaces, dashes or dots. Unlike Spark's own
rename and drop, which ignore unknown columns, these operators raise an error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import Expression, as_column, named


def _find_matching_columns(rows: DataFrame, name: str) -> list[str]:
    exact_matches = [column for column in rows.columns if column == name]
    return exact_matches or [
        column for column in rows.columns if column.lower() == name.lower()
    ]


def resolve_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name as it appears in the DataFrame's schema."""
    matches = _find_matching_columns(rows, name)
    if len(matches) != 1:
        error_prefix = "Several columns" if matches else "No column"
        raise ValueError(f"{error_prefix} named {name!r} among {rows.columns}")
    return matches[0]


def resolve_column(rows: DataFrame, expr: Expression) -> Column:
    """Resolve an unquoted column name, SQL expression string or Column to a Column."""
    if isinstance(expr, str) and _find_matching_columns(rows, expr):
        return named(resolve_column_name(rows, expr))
    return as_column(expr)


def project(rows: DataFrame, *items: Expression) -> DataFrame:
    """Select columns and expressions; ``"*"`` selects all columns."""
    return rows.select(*(resolve_column(rows, expr) for expr in items))


def derive(rows: DataFrame, formulas: Mapping[str, Expression]) -> DataFrame:
    """Add or replace one column per expression in ``formulas``, in a single projection."""
    return rows.withColumns(
        {name: resolve_column(rows, expr) for name, expr in formulas.items()}
    )


def add_constants(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each of the given Python values."""
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def rename(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, preserving their order and metadata."""
    resolved = {resolve_column_name(rows, old): new for old, new in new_names.items()}
    return rows.toDF(*(resolved.get(name, name) for name in rows.columns))


def drop(rows: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns."""
    return rows.drop(*(resolve_column_name(rows, name) for name in names))


def convert(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that cannot be cast become null."""
    resolved = {resolve_column_name(rows, name): dtype for name, dtype in types.items()}
    return rows.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in resolved.items()}
    )


def compute_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter on it, which would
    parse each line several times. Wrapping it in a generator prevents that inlining.
    """
    return rows.select("*", F.explode(F.array(expr)).alias(name))

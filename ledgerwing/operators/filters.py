"""Row filters. Conditions are SQL strings or Columns; rows with a null condition are dropped."""

from functools import reduce

from pyspark.sql import DataFrame

from ledgerwing.functions.names import Expression, as_column, named
from ledgerwing.operators.columns import resolve_column_name


def keep(df: DataFrame, *conditions: Expression) -> DataFrame:
    """Return the rows that satisfy all conditions."""
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)


def filter_with_flag(df: DataFrame, flag_col: str, condition: Expression) -> DataFrame:
    """Filter rows on a condition and add its result as a boolean column."""
    return df.withColumn(flag_col, as_column(condition)).filter(named(flag_col))


def exclude_codes(df: DataFrame, column: str, *codes: str | int) -> DataFrame:
    """Return the rows where ``column`` is non-null and not in ``codes``.

    Codes are compared as strings. Comparing with a number would make Spark implicitly cast the
    column, which fails on a code like 'C536379' and treats '0536365' and '536365' as equal.
    """
    code_col = named(resolve_column_name(df, column)).cast("string")
    return df.filter(
        code_col.isNotNull() & ~code_col.isin([str(code) for code in codes])
    )

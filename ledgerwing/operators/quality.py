"""Deduplicate rows and count data quality defects per batch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import Expression, alias_columns, as_column, named


def deduplicate_with_counts(
    df: DataFrame, *ignored_cols: str, **measures: Column
) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and any named aggregates in ``measures``.

    Rows are compared on all columns except ``ignored_cols``, using null-safe equality. ``groupBy``
    allows map-side aggregation, whereas a window would shuffle every copy of a row to one task.
    """
    measures = {"copies": F.count("*"), **measures}
    key_cols = [named(name) for name in df.drop(*ignored_cols).columns]
    return df.groupBy(*key_cols).agg(*alias_columns(measures))


def count_defects(
    df: DataFrame, by: str, defects: Mapping[str, Expression]
) -> DataFrame:
    """Return ``line_count``, ``repeated_lines`` and a row count for each defect, per group."""
    copies = F.col("copies")
    defect_counts = (
        F.sum(F.when(as_column(condition), copies).otherwise(0)).alias(name)
        for name, condition in defects.items()
    )
    return (
        deduplicate_with_counts(df)
        .groupBy(named(by))
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies - 1).alias("repeated_lines"),
            *defect_counts
        )
    )

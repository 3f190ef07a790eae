"""Summary statistics as DataFrames, each computed in a single pass with partial aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ledgerwing.functions.names import alias_columns, named


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    measures: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the aggregates built by ``measures``.

    All columns are aggregated in wide format, so only the small result is unpivoted.
    """
    if not columns:
        raise ValueError("There are no columns to summarise")
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"), *alias_columns(measures(named(column)))
        )
        for column in columns
    ]
    group_cols = [named(name) for name in by]
    wide_df = df.groupBy(*group_cols).agg(F.array(*summaries).alias("_summaries"))
    return wide_df.select(*group_cols, F.inline_outer("_summaries"))


def _columns_of_type(df: DataFrame, data_type: type, by: Sequence[str]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in by
    ]


def numeric_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute non-null count, mean, sample and population stddev, min and max per numeric column."""

    def build_measures(column: Column) -> dict[str, Column]:
        value = column.cast("double")
        return {
            "value_count": F.count(value),
            "mean_value": F.avg(value),
            "stddev_sample": F.stddev_samp(value),
            "stddev_population": F.stddev_pop(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return summarise_columns(
        df, _columns_of_type(df, NumericType, by), build_measures, by
    )


def text_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute non-null count, min and max (in code point order) per string column."""

    def build_measures(column: Column) -> dict[str, Column]:
        return {
            "value_count": F.count(column),
            "min_value": F.min(column),
            "max_value": F.max(column),
        }

    return summarise_columns(
        df, _columns_of_type(df, StringType, by), build_measures, by
    )


def correlation(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Compute ``pair_count`` and Pearson ``correlation`` over rows where both values are non-null.

    The correlation is null if either column is constant, whereas Spark's ``corr`` divides by zero.
    Constant columns are detected by comparing min and max, because floating-point error can leave
    a merged variance slightly above zero.
    """
    x = named(x_col).cast("double")
    y = named(y_col).cast("double")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson_r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.when(F.abs(pearson_r) > 1, F.signum(pearson_r)).otherwise(pearson_r)
    return df.filter(x.isNotNull() & y.isNotNull()).agg(
        F.count("*").alias("pair_count"),
        F.when(both_vary, clamped).alias("correlation"),
    )

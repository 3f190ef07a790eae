"""Compute approximate quantiles without a global sort or shuffling a whole group to one task.

Each estimate is an actual value from the column, and its rank is off by at most
``rank_error * value_count``. ``value_count`` itself is exact. Nulls are ignored.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.names import alias_columns, named

# Multiplier on the requested accuracy, to keep estimates well within the error bound.
_ACCURACY_FACTOR = 5


def _accuracy_for_error(rank_error: float) -> int:
    if not 0 < rank_error < 1:
        raise ValueError(f"The rank error must lie between 0 and 1, got {rank_error}")
    return math.ceil(_ACCURACY_FACTOR / rank_error)


def approx_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Return one row with ``value_count`` and each named quantile, using one sketch per task."""
    probabilities = [float(probability) for probability in quantiles.values()]
    percentiles = F.percentile_approx(
        named(column), probabilities, _accuracy_for_error(rank_error)
    )
    estimates = {name: F.get(percentiles, i) for i, name in enumerate(quantiles)}
    return df.agg(
        F.count(named(column)).alias("value_count"), *alias_columns(estimates)
    )


def approx_group_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float,
    by: Sequence[str],
) -> DataFrame:
    """Return ``value_count`` and each named quantile per group, using :func:`rank_summary`.

    A sketch per group would force tasks with many groups to fall back to sort-based aggregation.
    """
    group_cols = [named(name) for name in by]
    summary_df = rank_summary(df, column, _accuracy_for_error(rank_error), by)
    cdf_df = summary_df.withColumn(
        "_reached", _cumulative_fraction(group_cols, Window.currentRow)
    )
    estimates = {
        name: F.min(F.when(F.col("_reached") >= probability, F.col("_value")))
        for name, probability in quantiles.items()
    }
    return cdf_df.groupBy(*group_cols).agg(
        F.sum("_count").alias("value_count"), *alias_columns(estimates)
    )


def rank_summary(
    df: DataFrame, column: str, num_bins: int, by: Sequence[str]
) -> DataFrame:
    """Summarise each group as ``_value`` and ``_count`` rows with rank error below ``1 / num_bins``.

    Each group's distinct values are counted, then hashed into one bucket per shuffle partition.
    Each bucket is compressed to ``num_bins`` bins, represented by their maximum value and total
    count. A group of any size therefore yields at most ``num_buckets * num_bins`` rows.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [named(name) for name in by]
    counts_df = df.groupBy(*group_cols, named(column).alias("_value")).agg(
        F.count(named(column)).alias("_count")
    )
    fraction_below = _cumulative_fraction(
        [*group_cols, F.col("_slice")], Window.currentRow - 1
    )
    return (
        counts_df.withColumn("_slice", F.pmod(F.xxhash64("_value"), num_buckets))
        .withColumn("_step", F.floor(F.zeroifnull(fraction_below) * num_bins))
        .groupBy(*group_cols, "_slice", "_step")
        .agg(F.max("_value").alias("_value"), F.sum("_count").alias("_count"))
        .drop("_slice", "_step")
    )


def _cumulative_fraction(group_cols: Sequence[Column], frame_end: int) -> Column:
    """Return the fraction of a group's count up to row offset ``frame_end``, ordered by value."""
    window = Window.partitionBy(*group_cols).orderBy("_value")
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.try_divide(
        F.sum("_count").over(running_window), F.sum("_count").over(full_window)
    )

"""Sort, rank and preview rows without moving a whole table to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.names import SortOrder, parse_sort_keys
from ledgerwing.functions.positions import row_number_in_partition
from ledgerwing.sources.workspace import checkpoint


def preview(df: DataFrame, n: int = 10, order: SortOrder | None = None) -> DataFrame:
    """Return up to ``n`` rows: the first by ``order`` if given, otherwise arbitrary rows."""
    return (df if order is None else df.orderBy(*parse_sort_keys(order))).limit(n)


def top_rows(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1.

    Each task computes a local top N, so only ``n`` rows reach the unpartitioned window.
    """
    row_number = F.row_number().over(Window.orderBy(*parse_sort_keys(order)))
    return preview(df, n, order).select(row_number.alias(rank_col), "*")


def sort_with_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str = "row_place"
) -> DataFrame:
    """Sort a DataFrame globally and add consecutive row numbers starting at 1.

    The global row number is the row number within the partition plus the sizes of all preceding
    partitions. The sorted data is checkpointed because recomputing the sort could choose different
    range boundaries and invalidate those sizes. Ties are broken by source partition ID, so a
    heavily skewed sort key can be spread across many tasks.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sorted_df = checkpoint(
        tagged_df.orderBy(*parse_sort_keys(order), "_origin").drop("_origin")
    )
    sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    global_row_number = offset_array[F.spark_partition_id()] + row_number_in_partition()
    return sorted_df.select(global_row_number.alias(output_col), "*")


def sort_within_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort each partition without a shuffle, adding ``partition_id`` and ``row_place``."""
    return df.sortWithinPartitions(*parse_sort_keys(order)).select(
        F.spark_partition_id().alias("partition_id"),
        row_number_in_partition().alias("row_place"),
        "*",
    )

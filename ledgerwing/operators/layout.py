"""Control and inspect DataFrame partitioning."""

import math
from collections import Counter
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType

from ledgerwing.functions.names import named
from ledgerwing.session import settings, get_shuffle_partitions

PARTITION_ID = "partition_id"
# Sorting or grouping this many invoice lines takes about 200 MB.
ROWS_PER_TASK = 1_000_000
# Keys are salted in runs of adjacent rows, which compress well. This many keep tasks balanced.
_RUNS_PER_TASK = 1000
# Spark samples about this many rows per range, so shorter runs would not improve the boundaries.
_RUNS_PER_SAMPLED_RANGE = 100
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_PLAIN = (StringType, NumericType, DatetimeType)


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def scaled_partitions(
    df: DataFrame, row_count: int | None = None
) -> AbstractContextManager:
    """Temporarily raise partition counts to cap task size when sorting or grouping a stored table.

    Spark sizes scans by compressed bytes, which can expand twentyfold, and never adds shuffle
    partitions. Sizing therefore uses ``row_count``, which is computed if not provided.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(
        (df.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    scan_partitions = int(
        spark.conf.get(_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    )
    current_conf = {
        _SCAN_TASKS: scan_partitions,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    return settings(
        spark,
        {key: str(n_tasks) for key, value in current_conf.items() if value < n_tasks},
    )


def with_partition_id(df: DataFrame, name: str = PARTITION_ID) -> DataFrame:
    """Add a column with each row's current partition id."""
    return df.withColumn(name, F.spark_partition_id())


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique row id column, without a shuffle.

    Ids have gaps and depend on partitioning, so write the result before other tables reference it.
    """
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def repartition_round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition round-robin to get evenly sized partitions regardless of skew."""
    return with_partition_id(df.repartition(partitions))


def repartition_by_key(
    df: DataFrame, key: str, partitions: int | None = None, name: str = PARTITION_ID
) -> DataFrame:
    """Hash-partition by ``key``. Spark chooses the partition count if ``partitions`` is omitted.

    All rows of a hot key land in one partition. :func:`profile_key_partitions` detects this skew
    in advance, and :func:`repartition_by_key_balanced` avoids it.

    With a fixed partition count, each reducer must fetch a fixed fraction of the table. The map
    tasks therefore sort their rows first, since similar adjacent rows compress much better.
    """
    if partitions is None:
        return with_partition_id(df.repartition(named(key)), name)
    sorted_df = df.sortWithinPartitions(_locality_sort_key(df, key))
    return with_partition_id(sorted_df.repartition(partitions, named(key)), name)


def _locality_sort_key(df: DataFrame, key: str) -> Column:
    """Pack 16-bit hashes of the key and up to three other columns into a cheap bigint sort key."""
    other_cols = [
        field.name
        for field in df.drop(key).schema
        if isinstance(field.dataType, _PLAIN)
    ]
    sort_key = F.lit(0).cast("bigint")
    for column in [key, *other_cols[:3]]:
        sort_key = F.shiftleft(sort_key, 16).bitwiseOR(
            F.hash(named(column)).bitwiseAND(0xFFFF)
        )
    return sort_key


def count_rows_by_key(df: DataFrame, key: str) -> Counter[int]:
    """Return row counts by key hash, in key order, scanning only the key column.

    Counts are collected to the driver, so the key must stay low-cardinality at scale (e.g. a date).
    """
    counts_df = df.groupBy(named(key)).agg(F.count("*").alias("_rows"))
    sorted_df = counts_df.coalesce(1).sortWithinPartitions(named(key))
    counts = Counter()
    for key_hash, n_rows in sorted_df.select(F.xxhash64(named(key)), "_rows").collect():
        counts[key_hash] += n_rows
    return counts


def in_key_ranges(
    df: DataFrame,
    key: str,
    partitions: int | None = None,
    counts: Counter[int] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Range-partition evenly by ``key``, splitting hot keys across multiple partitions.

    ``partitions`` defaults to the session's shuffle partition count. Balancing uses row counts
    because Spark's own skew handling uses compressed size and so misses heavily duplicated rows.
    Spark samples range boundaries in an extra pass over all columns; pass ``counts`` from
    :func:`count_rows_by_key` to skip it.

    Without ``counts``, keys are split by a salt that is shuffled with each row. If ``row_count``
    is given, runs of adjacent rows share a salt, so it compresses to almost nothing.
    """
    partitions = partitions or get_shuffle_partitions(df.sparkSession)
    indexed_df = with_row_ids(df, "_row")
    if counts:
        return _partition_by_key_counts(indexed_df, key, partitions, counts)
    if row_count:
        run_length = math.ceil(row_count / partitions / _RUNS_PER_SAMPLED_RANGE)
        indexed_df = indexed_df.withColumn("_row", F.floor(F.col("_row") / run_length))
    return indexed_df.repartitionByRange(partitions, named(key), "_row").drop("_row")


def _partition_by_key_counts(
    indexed_df: DataFrame, key: str, partitions: int, counts: Counter[int]
) -> DataFrame:
    """Hash each row to an offset in its key's cumulative count range, then split offsets evenly."""
    rows_per_partition = math.ceil(counts.total() / partitions)
    key_sizes = list(counts.values())
    key_ranges_df = indexed_df.sparkSession.createDataFrame(
        pa.table(
            {
                "_key": list(counts),
                "_size": key_sizes,
                "_end": list(accumulate(key_sizes)),
            }
        )
    )
    run_id = F.floor(F.col("_row") / math.ceil(rows_per_partition / _RUNS_PER_TASK))
    offset = F.col("_end") - F.col("_size") + F.pmod(F.xxhash64(run_id), F.col("_size"))
    return (
        indexed_df.join(
            F.broadcast(key_ranges_df), F.xxhash64(named(key)) == F.col("_key"), "left"
        )
        .withColumn("_range", (offset / rows_per_partition).cast("int"))
        .drop("_row", *key_ranges_df.columns)
        .repartitionById(partitions, "_range")
        .drop("_range")
    )


def repartition_by_key_balanced(
    df: DataFrame,
    key: str,
    partitions: int | None = None,
    counts: Counter[int] | None = None,
) -> DataFrame:
    """Apply :func:`in_key_ranges` to a stored table, defaulting to at least its scan partitions."""
    if not partitions:
        partitions = max(
            df.rdd.getNumPartitions(), get_shuffle_partitions(df.sparkSession)
        )
    return with_partition_id(in_key_ranges(df, key, partitions, counts))


def coalesce_partitions(df: DataFrame, partitions: int) -> DataFrame:
    """Coalesce into fewer partitions, without a shuffle."""
    return with_partition_id(df.coalesce(partitions))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty partition under the current partitioning."""
    return (
        with_partition_id(df).groupBy(PARTITION_ID).agg(F.count("*").alias("row_count"))
    )


def profile_key_partitions(
    df: DataFrame, key: str, partitions: int | None = None
) -> DataFrame:
    """Return ``row_count``, ``key_count`` and ``largest_key_rows`` per hash partition of ``key``.

    Rows are counted per key, and each count is assigned to the partition that
    :func:`repartition_by_key` would choose. This measures skew without shuffling the input rows.
    """
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = df.groupBy(named(key)).agg(F.count("*").alias("_rows"))
    return counts_df.groupBy(
        F.pmod(F.hash(named(key)), partitions).alias(PARTITION_ID)
    ).agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.max("_rows").alias("largest_key_rows"),
    )

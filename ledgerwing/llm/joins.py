"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 1024
BROADCAST_ROWS = 500_000


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a table with one row per key, salting the keys by a hash of ``spread_by``.

    A table row is replicated only for the salts that occur with its key, so rare keys cost no more
    than in a plain join. ``df`` is read twice.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    replicated = (
        salted.select(*join_keys, "salt").distinct().join(table, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join a wide DataFrame to a materialized lookup table with a few fixed-width columns.

    Triggers a count of the table. Tables of up to ``BROADCAST_ROWS`` rows are broadcast to avoid
    shuffling ``df``. Larger ones use a shuffle join; pass ``spread_by`` to salt it for hot keys.
    """
    if table.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(join_keys), how)
    if spread_by is None:
        return df.join(table, list(join_keys), how)
    return salted_join(df, table, join_keys, spread_by, how)

"""Deterministic hash-based sampling that is stable across task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a uniform value in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes from a materialised DataFrame.

    A plain top-k would send every partition's lowest rows to a single task, so the rows are first
    counted and pre-filtered to a small multiple of the limit.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(uniform(key) < fraction).orderBy(uniform(key), key).limit(limit)

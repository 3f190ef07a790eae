"""Draw samples and divide tables into disjoint sets.

A seeded draw depends on each row's position in its partition. Rows read from files keep their
positions when a task is retried. Rows that come out of a shuffle do not, so pass those through
:func:`ledgerwing.sources.workspace.checkpoint` first, or divide them by key.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import named

SPLIT_NO = "split_no"
KEY_BUCKETS = 100


def sample_rows(
    rows: DataFrame, share: float, seed: int, replace: bool = False
) -> DataFrame:
    """Keep each row with probability ``share``, or with ``replace`` that often on average."""
    if share < 0 or (share > 1 and not replace):
        raise ValueError(f"Cannot draw a share of {share}")
    return rows.sample(withReplacement=replace, fraction=float(share), seed=seed)


def _split_index(position: Column, length: int, weights: Sequence[float]) -> Column:
    """Cut the range from 0 to ``length`` by weights, and number the piece a position falls in."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Weights must be zero or more and not all zero, got {list(weights)}"
        )
    *cuts, total = accumulate(Fraction(str(weight)) for weight in weights)
    pieces = (
        F.when(position < float(cut * length / total), no)
        for no, cut in enumerate(cuts)
    )
    return F.coalesce(*pieces, F.lit(len(cuts)))


def assign_random_splits(
    rows: DataFrame, weights: Sequence[float], seed: int
) -> DataFrame:
    """Add ``split_no``, drawn independently per row in proportion to the weights.

    One scan labels all sets, where ``randomSplit`` scans and sorts the table once per set.
    """
    drawn = rows.withColumn("_draw", F.rand(seed))
    return drawn.withColumn(SPLIT_NO, _split_index(F.col("_draw"), 1, weights)).drop(
        "_draw"
    )


def assign_splits_by_key(
    rows: DataFrame, key: str, weights: Sequence[float]
) -> DataFrame:
    """Add ``split_no`` from a digest of the key, so a key's set never depends on other rows.

    The first 32 bits of the MD5 digest pick one of 100 buckets, which any other tool can
    reproduce. A null key counts as the empty text.
    """
    digest = F.md5(F.coalesce(named(key).cast("string"), F.lit("")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % KEY_BUCKETS
    split_no = _split_index(F.col("_bucket"), KEY_BUCKETS, weights)
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn(SPLIT_NO, split_no)
        .drop("_bucket")
    )


def split_by_label(
    labelled: DataFrame, labels: Iterable, column: str = SPLIT_NO
) -> list[DataFrame]:
    """One table per label, without the label column."""
    return [labelled.filter(named(column) == label).drop(column) for label in labels]

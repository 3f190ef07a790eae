"""Crosstabs, frequent values and word counts. Null is treated as a regular value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import named, quote
from ledgerwing.functions.text import words
from ledgerwing.sources.workspace import checkpoint


def cross_counts(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Return a long-format crosstab with one row per non-empty cell, suited to any cardinality."""
    return df.groupBy(named(index_col), named(pivot_col)).agg(
        F.count("*").alias("line_count")
    )


def crosstab(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Pivot counts into one row per ``index_col`` value and one column per ``pivot_col`` value.

    Columns are named ``<pivot_col>_<value>`` in ascending order, after ``no_<pivot_col>`` for null.
    Exceeding ``spark.sql.pivotMaxValues`` raises an error instead of truncating the result; use
    :func:`cross_counts` in that case.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    counts_df = checkpoint(cross_counts(df, index_col, pivot_col))
    label = F.coalesce(
        F.concat(F.lit(f"{pivot_col}_"), named(pivot_col).cast("string")),
        F.lit(f"no_{pivot_col}"),
    )
    values_df = counts_df.select(named(pivot_col)).distinct().orderBy(named(pivot_col))
    labels = [row[0] for row in values_df.select(label).take(max_values + 1)]
    if len(labels) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values; use cross_counts instead"
        )
    if not labels:
        return counts_df.select(named(index_col))
    labelled_df = counts_df.select(
        named(index_col), label.alias("_label"), "line_count"
    )
    pivoted_df = (
        labelled_df.groupBy(named(index_col)).pivot("_label", labels).sum("line_count")
    )
    return pivoted_df.na.fill(0, [quote(name) for name in labels])


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """For each column, return exactly the values whose relative frequency exceeds ``support``.

    The output columns are ``column_name``, ``item_value`` (as a string) and ``line_count``.
    """
    keys = [named(name) for name in columns]
    column_name = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for key, name in zip(keys, columns))
    )
    counts_df = df.groupingSets([[key] for key in keys], *keys).agg(
        column_name.alias("column_name"), F.count("*").alias("line_count")
    )
    # Decimal arithmetic avoids rounding errors for counts exactly at the threshold.
    threshold = df.agg(F.count("*") * F.lit(support).cast("decimal(13, 12)")).scalar()
    item_value = F.coalesce(*(key.cast("string") for key in keys))
    return counts_df.filter(F.col("line_count") > threshold).select(
        "column_name", item_value.alias("item_value"), "line_count"
    )


def frequent_candidates(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return up to ``1 / support`` values per column, including all that exceed ``support``.

    Each task keeps a fixed number of counters, so nothing is shuffled by value. The result may
    contain false positives.
    """
    sketches_df = df.stat.freqItems([quote(name) for name in columns], support).toDF(
        *columns
    )
    strings_df = sketches_df.select(
        *(named(name).cast("array<string>") for name in columns)
    )
    unpivoted_df = strings_df.unpivot([], None, "column_name", "_items")
    return unpivoted_df.select("column_name", F.explode("_items").alias("item_value"))


def word_counts(df: DataFrame, text_col: str, owner_col: str) -> DataFrame:
    """Count the ``occurrences`` and distinct owners (``owner_count``) of each lowercased ``word``.

    Texts are heavily duplicated, so (text, owner) pairs are pre-aggregated and each is tokenized
    only once. Aggregating by word and owner next distributes a common word across many tasks.
    """
    text_counts_df = (
        df.filter(named(text_col).isNotNull())
        .groupBy(named(text_col).alias("text"), named(owner_col).alias("owner"))
        .count()
    )
    words_df = text_counts_df.select(
        F.explode(words(F.lower("text"))).alias("word"), "owner", "count"
    )
    return (
        words_df.filter("word != ''")
        .groupBy("word")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("owner").alias("owner_count"),
        )
    )

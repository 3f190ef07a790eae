"""Pack columns into structs, arrays and maps, and flatten them back into columns and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import named, quote
from ledgerwing.functions.text import words
from ledgerwing.operators.columns import drop


def pack_struct(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Replace columns with a single struct containing them; the struct itself is never null."""
    return drop(df.withColumn(name, F.struct(*map(named, columns))), *columns)


def unpack_struct(df: DataFrame, struct_col: str, *fields: str) -> DataFrame:
    """Add the given struct fields as top-level columns, or all fields if none are given."""
    field_cols = [named(struct_col).getField(field).alias(field) for field in fields]
    return df.select("*", *(field_cols or [f"{quote(struct_col)}.*"]))


def explode_words(df: DataFrame, text_col: str, name: str = "word") -> DataFrame:
    """Explode a text column into one row per word; rows with null text are dropped."""
    return df.withColumn(name, F.explode(words(named(text_col))))


def with_map(df: DataFrame, name: str, key_col: str, value_col: str) -> DataFrame:
    """Add a single-entry map. Rows with a null key are dropped because map keys cannot be null."""
    non_null_df = df.filter(named(key_col).isNotNull())
    return non_null_df.withColumn(name, F.create_map(named(key_col), named(value_col)))


def explode_map(df: DataFrame, column: str) -> DataFrame:
    """Explode a map into one row per entry, adding ``entry_key`` and ``entry_value``."""
    return df.select("*", F.explode(named(column)).alias("entry_key", "entry_value"))


def summarise_array(df: DataFrame, column: str) -> DataFrame:
    """Replace an integer array with the ``value_count`` and ``value_total`` of its non-null values.

    The total is a decimal to avoid intermediate overflow when large values cancel out. It is
    null if there are no values.
    """
    sum_type = "decimal(38, 0)"
    compacted_df = df.withColumn(column, F.array_compact(named(column)))
    count = F.zeroifnull(F.array_size(named(column)))
    total = F.aggregate(named(column), F.lit(0).cast(sum_type), lambda acc, x: acc + x)
    return compacted_df.withColumns(
        {"value_count": count, "value_total": F.when(count > 0, total)}
    ).drop(column)


def nest_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    """Group by ``key`` and collect the other columns into an array of structs, sorted ascending.

    All rows for a key end up in one value, so use this for bounded groups, such as invoices.
    """
    row_struct = F.struct(*(named(column) for column in df.columns if column != key))
    # Repartition first: map-side aggregation would only wrap the rows without reducing their size.
    grouped = df.repartition(named(key)).groupBy(named(key))
    return grouped.agg(F.sort_array(F.collect_list(row_struct)).alias(name))

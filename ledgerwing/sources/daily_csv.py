"""Lossless reads and writes of CSV datasets partitioned by day.

The layout is ``<day column>=2011-06-24/part-*.csv``. Nulls are written as empty fields and empty
strings as ``""``. Quotes are escaped by doubling, and multiline values are quoted.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named
from ledgerwing.operators.layout import (
    PARTITION_ID,
    scaled_partitions,
    count_rows_by_key,
    repartition_by_key_balanced,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable: a single task reads each file, so cap the file size.
ROWS_PER_FILE = 1_000_000


def write_daily_csv(
    df: DataFrame,
    path: str,
    date_col: str,
    header: Sequence[str] | None = None,
    repartition: bool = True,
) -> None:
    """Write a DataFrame as CSV to a new directory, partitioned by ``date_col``.

    ``header`` renames the non-partition columns in the output. Values are cast to strings last,
    so the shuffle and sort operate on compact types. Disable ``repartition`` if the input is
    already partitioned by day.
    """
    fields = df.drop(date_col).schema
    # Casting a timestamp to string emits fractional seconds only if present, at full precision.
    string_cols = [
        named(field.name).cast("string").alias(name)
        for field, name in zip(fields, header or fields.names, strict=True)
    ]
    day_counts = count_rows_by_key(df, date_col) if repartition else None
    with scaled_partitions(df, day_counts.total() if repartition else None):
        if repartition:
            df = repartition_by_key_balanced(df, date_col, counts=day_counts).drop(
                PARTITION_ID
            )
        sorted_df = df.sortWithinPartitions(named(date_col))
        writer = sorted_df.select(*string_cols, named(date_col)).write.partitionBy(
            date_col
        )
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_daily_csv(
    spark: SparkSession, path: str, schema: StructType, pattern: str = "*"
) -> DataFrame:
    """Read the output of :func:`write_daily_csv` using the original DataFrame's schema.

    ``pattern`` is a glob that selects partition directories, for example ``"*=2011-0[1-6]-*"``.
    """
    # The reader parses "" as null by default, so set nullValue to a sentinel absent from the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.schema(schema).option("basePath", path).csv(f"{path}/{pattern}")
    return df.select(*map(named, schema.names))

"""Parquet file streams: watch a directory, write rows to it, or replay a table's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named
from ledgerwing.sources.file_stream import (
    set_mtimes_in_path_order,
    build_file_stream_reader,
)
from ledgerwing.sources.tables import write_partitioned

# Upper bounds on the number of days and rows in each replayed file.
DAYS_PER_FILE = 7
ROWS_PER_FILE = 5_000_000
FILES_PER_BATCH = 8


def watch(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, or from subdirectories with a glob like ``in/*``."""
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def write_to_inbox(
    df: DataFrame, inbox_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append rows to a watched directory as new Parquet files."""
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        inbox_dir
    )


def replay_as_stream(
    df: DataFrame,
    date_col: str,
    inbox_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    days_per_file: int = DAYS_PER_FILE,
    rows_per_file: int = ROWS_PER_FILE,
    order_matters: bool = False,
) -> DataFrame:
    """Replay ``df`` as a stream ordered by the non-null ``date_col``, a few files per batch.

    The rows are written once to the new directory ``inbox_dir``. Each file is capped in days and
    rows, so a longer or higher-volume history produces more batches, not larger ones.
    """
    period_start = F.date_sub(
        named(date_col), F.pmod(F.unix_date(named(date_col)), F.lit(days_per_file))
    )
    write_partitioned(df, inbox_dir, "period", period_start, date_col, rows_per_file)
    set_mtimes_in_path_order(df.sparkSession, inbox_dir, order_matters)
    reader = build_file_stream_reader(df.sparkSession, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(df.schema).parquet(inbox_dir)

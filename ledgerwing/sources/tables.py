"""Parquet table definitions for a data directory, and helpers to create and write DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named
from ledgerwing.operators.layout import scaled_partitions, in_key_ranges
from ledgerwing.session import shuffle_cleanup, settings


@dataclass(frozen=True)
class Table:
    """A ``<name>.parquet`` file or directory, with an explicit schema to skip schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


INVOICE_LINES = Table(
    "invoice_lines",
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, file_date date",
)
FLIGHT_SUMMARY = Table(
    "flight_summary",
    "dest_country_name string, origin_country_name string, flight_count bigint, file_name string",
)
INVOICE_MESSAGES = Table("invoice_messages", "message_id bigint, json_text string")
BILLING_PERIODS = Table(
    "billing_periods",
    "period_id bigint, customer_id bigint, start_text string, end_text string",
)


def footer_row_count(table: Table, spark: SparkSession, data_dir: str) -> int:
    """Return the row count from Parquet footer metadata, without scanning the data."""
    # Only the DataSource V2 Parquet reader supports aggregate pushdown.
    pushdown_conf = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    with settings(spark, pushdown_conf):
        return table.read(spark, data_dir).count()


def number_sequence(
    spark: SparkSession, length: int, name: str = "number"
) -> DataFrame:
    """Return the integers 0 to ``length - 1``, generated on the executors."""
    return spark.range(length).toDF(name)


def create_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: StructType | str | DataFrame | None = None,
) -> DataFrame:
    """Create a DataFrame from in-memory rows.

    The schema can be explicit, copied from another DataFrame, or inferred from the data if omitted.
    A value that does not match its column type raises an error.
    """
    return spark.createDataFrame(
        rows, schema.schema if isinstance(schema, DataFrame) else schema
    )


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return it unchanged."""
    rows.createOrReplaceTempView(name)
    return rows


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back. Fail if the path exists."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    name: str,
    partition_expr: Column,
    key: str,
    rows_per_file: int = 0,
) -> None:
    """Write a new Parquet table partitioned as ``<name>=<partition_expr>``, derived from ``key``.

    Rows are evenly range-partitioned by key, so a small partition becomes one file and a skewed one
    is written by multiple tasks. Within a partition directory, file names sort in key order.
    """
    row_count = rows.count()
    with scaled_partitions(rows, row_count):
        partitioned_df = in_key_ranges(rows, key, row_count=row_count).withColumn(
            name, partition_expr
        )
        writer = partitioned_df.sortWithinPartitions(
            name, named(key)
        ).write.partitionBy(name)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)

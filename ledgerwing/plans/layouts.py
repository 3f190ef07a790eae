"""Jobs that partition tables and report partition statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.operators import layout
from ledgerwing.operators.columns import rename
from ledgerwing.sources.divided_table import DividedTable
from ledgerwing.sources.tables import FLIGHT_SUMMARY, INVOICE_LINES
from ledgerwing.sources.workspace import resolve_output_path


def flights_even_partitions(
    spark: SparkSession, data_dir: str, partitions: int = 5
) -> DataFrame:
    """Repartition the flight records evenly using round-robin partitioning."""
    return layout.repartition_round_robin(
        FLIGHT_SUMMARY.read(spark, data_dir), partitions
    )


def flights_destination_partitions(
    spark: SparkSession, data_dir: str, partitions: int | None = 5
) -> DataFrame:
    """Repartition the flight records so that each destination is in a single partition.

    With ``partitions=None``, Spark chooses the partition count based on data size.
    """
    flights = FLIGHT_SUMMARY.read(spark, data_dir)
    return layout.repartition_by_key(flights, "dest_country_name", partitions)


def flights_balanced_partitions(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Repartition the flight records by destination, splitting skewed keys across partitions."""
    flights = FLIGHT_SUMMARY.read(spark, data_dir)
    return layout.repartition_by_key_balanced(flights, "dest_country_name", partitions)


def flights_destination_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the flight records partitioned by destination and return per-partition statistics.

    Use ``DividedTable.read_key`` to read back a single destination.
    """
    flights = FLIGHT_SUMMARY.read(spark, data_dir)
    path = target or resolve_output_path(spark, "destinations")
    stored = DividedTable.write(flights, "dest_country_name", path).read()
    file_name = F.col("_metadata.file_name").alias("stored_file")
    per_route = stored.groupBy(
        "dest_country_name", "origin_country_name", file_name
    ).agg(F.count("*").alias("rows"), F.sum("flight_count").alias("flights"))
    return per_route.groupBy("dest_country_name").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("origin_country_name").alias("origin_count"),
        F.sum("flights").alias("total_flights"),
        F.count_distinct("stored_file").alias("stored_files"),
    )


def flights_merged_partitions(
    spark: SparkSession, data_dir: str, partitions: int = 5, merged: int = 2
) -> DataFrame:
    """Repartition the flight records by destination, then coalesce to ``merged`` partitions."""
    flights = FLIGHT_SUMMARY.read(spark, data_dir)
    repartitioned = layout.repartition_by_key(
        flights, "dest_country_name", partitions, "first_partition_id"
    )
    return layout.coalesce_partitions(repartitioned, merged)


def invoice_scan_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input partition of the invoice table scan."""
    return layout.partition_sizes(INVOICE_LINES.read(spark, data_dir))


def customer_partition_profile(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Report partition sizes and skew when invoice lines are partitioned by customer."""
    lines = INVOICE_LINES.read(spark, data_dir)
    return rename(
        layout.profile_key_partitions(lines, "customer_id", partitions),
        {"key_count": "customer_count", "largest_key_rows": "largest_customer_rows"},
    )


def line_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique row ID to each invoice line, since the feed has none."""
    return layout.with_row_ids(INVOICE_LINES.read(spark, data_dir))

"""Jobs that load, profile, validate and export the daily invoice CSV files.

``pattern`` is a glob on file paths within the feed, for example ``"*/2011-07-*.csv"``. Jobs that
write output create the directory ``target``, which defaults to a path in the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwing.functions.dates import TIMESTAMP_FORMAT
from ledgerwing.functions.rendering import as_text
from ledgerwing.operators.statistics import numeric_summary
from ledgerwing.operators.trade import hourly_sales
from ledgerwing.sources import feeds
from ledgerwing.sources.csv_files import read_csv, record_schema
from ledgerwing.sources.daily_csv import read_daily_csv, write_daily_csv
from ledgerwing.sources.inference import csv_column_types, infer_csv_schema, type_name
from ledgerwing.sources.tables import INVOICE_LINES, register_temp_view
from ledgerwing.sources.text_files import open_files
from ledgerwing.sources.validation import CheckedLines, validate_csv
from ledgerwing.sources.workspace import resolve_output_path

CSV_VIEW = "retail_lines"
INFERRED_VIEW = "retail_lines_inferred"

# The expected timestamp format, followed by the fallback for faulty point-of-sale terminals.
TIME_FORMS = (TIMESTAMP_FORMAT, "dd/MM/yyyy HH:mm")

# Rejection reason for a line, keyed by the first column that fails to parse.
REJECTION_REASONS = {
    "quantity": "bad_quantity",
    "invoice_date": "bad_date",
    "unit_price": "bad_price",
    "customer_id": "bad_customer",
}


def _validate_invoice_files(
    spark: SparkSession, data_dir: str, pattern: str | None
) -> CheckedLines:
    files = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    return validate_csv(files, feeds.INVOICE_SCHEMA, REJECTION_REASONS)


def invoice_csv_load(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Load the daily files into a typed temp view, setting malformed fields to null."""
    return register_temp_view(
        feeds.read_invoice_csv(spark, data_dir, pattern), CSV_VIEW
    )


def invoice_csv_daily_profile(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Summarise the numeric columns of each daily file to help detect anomalous days."""
    lines = feeds.read_invoice_csv(spark, data_dir, pattern)
    return numeric_summary(lines, by=["file_name"]).drop("stddev_population")


def invoice_csv_inferred_types(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Infer the column types of each daily file to detect schema drift."""
    files = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    return csv_column_types(files, feeds.INVOICE_HEADER, per_file=True)


def invoice_csv_inferred_rows(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Load the daily files into a temp view with an inferred schema and return values as strings.

    Inference scans every line and is lossless: a column falls back to string if any value fits no
    narrower type. Other readers can get the schema by calling ``record_schema`` on the view.
    """
    files = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    register_temp_view(
        read_csv(files, infer_csv_schema(files, feeds.INVOICE_SCHEMA.names)),
        INFERRED_VIEW,
    )
    df = spark.table(INFERRED_VIEW)
    schema = record_schema(df)
    string_columns = (
        as_text(df[field.name], field.dataType).alias(field.name) for field in schema
    )
    column_types = F.lit([type_name(field.dataType) for field in schema])
    return df.select("file_name", *string_columns, column_types.alias("column_types"))


def invoice_csv_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    forms: Sequence[str] = TIME_FORMS,
) -> DataFrame:
    """Aggregate sales by hour, using fallback formats for timestamps from faulty terminals."""
    raw_date_field = StructField("invoice_date", StringType())
    fields = [
        raw_date_field if f.name == raw_date_field.name else f
        for f in feeds.INVOICE_SCHEMA
    ]
    files = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    return hourly_sales(read_csv(files, StructType(fields)), forms)


def invoice_csv_validated_load(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write valid lines, quarantine invalid ones, and return counts by file and outcome."""
    validated = _validate_invoice_files(spark, data_dir, pattern)
    return validated.store(
        target or resolve_output_path(spark, "checked-invoices")
    ).outcome_counts()


def invoice_csv_rejected_lines(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Return the lines that a validated load would quarantine, for the shops to correct."""
    return _validate_invoice_files(spark, data_dir, pattern).rejected()


def invoice_daily_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None, gather: bool = True
) -> DataFrame:
    """Export the invoice table as CSV partitioned by file date, and read the output back.

    If the table is already partitioned by day, set ``gather=False`` to avoid the shuffle.
    """
    lines = INVOICE_LINES.read(spark, data_dir)
    target = target or resolve_output_path(spark, "invoices-by-day")
    write_daily_csv(lines, target, "file_date", feeds.INVOICE_HEADER, gather)
    return read_daily_csv(spark, target, lines.schema)

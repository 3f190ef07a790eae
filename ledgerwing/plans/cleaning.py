"""Jobs that handle missing values and duplicate lines in the invoice table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.text import coalesce_as_string, normalise_text
from ledgerwing.operators import missing, quality
from ledgerwing.operators.layout import scaled_partitions
from ledgerwing.operators.missing import Value
from ledgerwing.sources.tables import INVOICE_LINES, footer_row_count, store
from ledgerwing.sources.workspace import checkpoint, resolve_output_path

IDENTIFIERS = ("stock_code", "invoice_no")

# Per-column defaults for nulls, and exact-match replacements for uninformative values.
DEFAULTS = {"stock_code": 5, "description": "No Value"}
REPLACEMENTS = {"description": {"": "UNKNOWN"}}

# Data quality defects counted for each daily file, as row-level SQL predicates.
DEFECTS = {
    "late_lines": "date(invoice_date) < file_date",
    "undated_lines": "invoice_date IS NULL",
    "guest_lines": "customer_id IS NULL",
    "undescribed_lines": "description IS NULL OR description = ''",
    "unpriced_lines": "quantity IS NULL OR unit_price IS NULL",
}


def line_first_known_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with its description, falling back to the customer ID if it is null."""
    label = coalesce_as_string(F.col("description"), F.col("customer_id"))
    lines_df = INVOICE_LINES.read(spark, data_dir)
    return lines_df.select("description", "customer_id", label.alias("line_label"))


def drop_unidentified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines where both the stock code and the invoice number are null."""
    return missing.require_any(INVOICE_LINES.read(spark, data_dir), IDENTIFIERS)


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a missing value in any column."""
    return missing.require_all(INVOICE_LINES.read(spark, data_dir))


def fill_missing_codes(
    spark: SparkSession, data_dir: str, placeholder: str = "all"
) -> DataFrame:
    """Fill null stock codes and invoice numbers with a placeholder string."""
    return missing.fill_with(
        INVOICE_LINES.read(spark, data_dir), placeholder, IDENTIFIERS
    )


def fill_and_replace_defaults(
    spark: SparkSession,
    data_dir: str,
    defaults: Mapping[str, Value] = DEFAULTS,
    replacements: Mapping[str, Mapping[Value, Value]] = REPLACEMENTS,
) -> DataFrame:
    """Fill nulls with per-column defaults and mark empty descriptions as unknown."""
    return missing.apply_defaults(
        INVOICE_LINES.read(spark, data_dir), defaults, replacements
    )


def invoice_cleaning(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Drop lines without identifiers, normalise descriptions, deduplicate and write a new table."""
    lines_df = (
        drop_unidentified_lines(spark, data_dir)
        .withColumn("description", normalise_text(F.col("description")))
        .transform(
            missing.apply_defaults,
            {"description": DEFAULTS["description"]},
            REPLACEMENTS,
        )
    )
    clean_df = quality.deduplicate_with_counts(
        lines_df, "file_date", first_file_date=F.min("file_date")
    )
    with scaled_partitions(INVOICE_LINES.read(spark, data_dir)):
        return store(clean_df, target or resolve_output_path(spark, "clean-invoices"))


def daily_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, late-arriving and incomplete lines in each daily file."""
    lines_df = INVOICE_LINES.read(spark, data_dir)
    # Partition sizing applies at execution, so materialise the report (one row per day) in the block.
    with scaled_partitions(lines_df, footer_row_count(INVOICE_LINES, spark, data_dir)):
        return checkpoint(quality.count_defects(lines_df, "file_date", DEFECTS))

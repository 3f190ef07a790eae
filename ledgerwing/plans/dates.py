"""Date parsing and arithmetic jobs for invoices and manually entered billing periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.dates import (
    DAY_FIRST_FORMAT,
    ISO_DATE_FORMAT,
    timestamp_to_ntz,
    parse_date,
)
from ledgerwing.sources.tables import BILLING_PERIODS, INVOICE_LINES


def _parse_period_dates(spark: SparkSession, data_dir: str, *forms: str) -> DataFrame:
    return BILLING_PERIODS.read(spark, data_dir).select(
        "period_id",
        parse_date(F.col("start_text"), *forms).alias("start_date"),
        parse_date(F.col("end_text"), *forms).alias("end_date"),
    )


def line_age_at_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same UTC run timestamp to every line, along with the line's age in days."""
    run_time = timestamp_to_ntz(F.current_timestamp())
    run_date = run_time.cast("date")
    return INVOICE_LINES.read(spark, data_dir).select(
        "invoice_no",
        "invoice_date",
        run_time.alias("run_time"),
        run_date.alias("run_date"),
        F.datediff(run_date, "invoice_date").alias("age_days"),
    )


def invoice_date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dates five days before and after each invoice, and each line's arrival delay."""
    invoice_day = F.col("invoice_date").cast("date")
    return INVOICE_LINES.read(spark, data_dir).select(
        "invoice_no",
        invoice_day.alias("invoice_day"),
        F.date_sub(invoice_day, 5).alias("five_days_before"),
        F.date_add(invoice_day, 5).alias("five_days_after"),
        F.datediff("file_date", invoice_day).alias("days_late"),
    )


def period_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each billing period's start and end as ISO dates; invalid values become null."""
    return _parse_period_dates(spark, data_dir, ISO_DATE_FORMAT)


def period_day_first_dates(
    spark: SparkSession, data_dir: str, form: str = DAY_FIRST_FORMAT
) -> DataFrame:
    """Parse billing period bounds in the given format, as dates and as midnight timestamps."""
    return _parse_period_dates(spark, data_dir, form).withColumns(
        {
            "start_time": F.col("start_date").cast("timestamp_ntz"),
            "end_time": F.col("end_date").cast("timestamp_ntz"),
        }
    )


def period_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing period lengths as start minus end, parsing non-ISO dates as day-first."""
    start = F.col("start_date")
    end = F.col("end_date")
    return _parse_period_dates(
        spark, data_dir, ISO_DATE_FORMAT, DAY_FIRST_FORMAT
    ).withColumns(
        {"day_gap": F.datediff(start, end), "month_gap": F.months_between(start, end)}
    )

"""Aggregate hourly sales from invoice lines with unparsed timestamp strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.dates import parse_timestamp
from ledgerwing.operators.columns import compute_once
from ledgerwing.operators.spend import line_cost, round_totals


def hourly_sales(lines_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Compute the line count, first and last sale time, and total cost per hour.

    ``invoice_date`` is parsed with the first format that matches exactly; unparseable values form
    one null group. Fallback formats are tried only when the primary format fails, and
    ``recovered_lines`` counts the lines they parse.
    """
    primary, *fallbacks = (
        parse_timestamp(F.col("invoice_date"), fmt) for fmt in formats
    )
    df = compute_once(lines_df, "usual", primary).withColumn(
        "time", F.coalesce("usual", *fallbacks)
    )
    hour = F.expr("timestampadd(HOUR, hour(time), CAST(date(time) AS timestamp_ntz))")
    totals_df = df.groupBy(hour.alias("sale_hour")).agg(
        F.count("*").alias("line_count"),
        (F.count("time") - F.count("usual")).alias("recovered_lines"),
        F.min("time").alias("first_sale"),
        F.max("time").alias("last_sale"),
        F.sum(line_cost()).alias("total_cost"),
    )
    return round_totals(totals_df)

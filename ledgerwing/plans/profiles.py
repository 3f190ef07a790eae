"""Jobs that profile the invoice table: summaries, quantiles, crosstabs and frequent values."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.operators import frequencies, quantiles, statistics
from ledgerwing.operators.columns import rename
from ledgerwing.sources.tables import INVOICE_LINES

RANK_ERROR = 0.05
FREQUENT_SHARE = 0.01
PRODUCT_AND_QUANTITY = ("stock_code", "quantity")


def invoice_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric invoice column."""
    return statistics.numeric_summary(INVOICE_LINES.read(spark, data_dir))


def invoice_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min and max of each string column in the invoice table."""
    return statistics.text_summary(INVOICE_LINES.read(spark, data_dir))


def quantity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between quantity and unit price."""
    return statistics.correlation(
        INVOICE_LINES.read(spark, data_dir), "quantity", "unit_price"
    )


def approx_median_price(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the median unit price without sorting the table."""
    lines = INVOICE_LINES.read(spark, data_dir)
    median = quantiles.approx_quantiles(
        lines, "unit_price", {"median_price": 0.5}, rank_error
    )
    return rename(median, {"value_count": "price_count"})


def approx_product_price_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the unit price quartiles for each product."""
    lines = INVOICE_LINES.read(spark, data_dir)
    probabilities = {"price_q1": 0.25, "price_median": 0.5, "price_q3": 0.75}
    quartiles = quantiles.approx_group_quantiles(
        lines, "unit_price", probabilities, rank_error, by=["stock_code"]
    )
    return rename(quartiles, {"value_count": "price_count"})


def stock_quantity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by product and quantity, with one row per observed pair."""
    return frequencies.cross_counts(
        INVOICE_LINES.read(spark, data_dir), *PRODUCT_AND_QUANTITY
    )


def stock_quantity_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot line counts into one row per product and one column per quantity."""
    return frequencies.crosstab(
        INVOICE_LINES.read(spark, data_dir), *PRODUCT_AND_QUANTITY
    )


def frequent_values_exact(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return exact counts of products and quantities whose relative frequency exceeds ``share``."""
    lines = INVOICE_LINES.read(spark, data_dir)
    return frequencies.frequent_values(lines, PRODUCT_AND_QUANTITY, share)


def frequent_values_approx(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find candidate frequent products and quantities in fixed memory, with no false negatives."""
    lines = INVOICE_LINES.read(spark, data_dir)
    return frequencies.frequent_candidates(lines, PRODUCT_AND_QUANTITY, share)

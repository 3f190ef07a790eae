"""Jobs that reshape, filter, summarise and sort the typed flight summary table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.names import Expression
from ledgerwing.operators import columns, ordering, routes
from ledgerwing.operators.filters import keep
from ledgerwing.sources.tables import FLIGHT_SUMMARY, number_sequence

# Appended to the sort keys so that only identical rows tie.
TIE_BREAKERS = "flight_count, dest_country_name, origin_country_name, file_name"

RARE_ROUTE_CONDITIONS = ("flight_count < 2", "origin_country_name != 'Croatia'")

CONSUMER_COLUMNS = (
    "destination",
    "`This Long Column-Name` AS new_col",
    "count2",
    "CAST(count2 AS string) AS count_text",
)


def flight_domestic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag domestic routes and add a constant 1 column for downstream consumers to sum."""
    df = FLIGHT_SUMMARY.read(spark, data_dir)
    flagged_df = columns.derive(
        df, {"within_country": "dest_country_name = origin_country_name"}
    )
    return columns.add_constants(flagged_df, {"number_one": 1})


def flight_column_reshape(
    spark: SparkSession, data_dir: str, wanted: Sequence[Expression] = CONSUMER_COLUMNS
) -> DataFrame:
    """Map the flight table to a consumer's schema and select columns by name or SQL expression."""
    derived_cols = {
        "This Long Column-Name": "origin_country_name",
        "count2": "FLIGHT_COUNT",
    }
    return (
        FLIGHT_SUMMARY.read(spark, data_dir)
        .transform(columns.rename, {"dest_country_name": "destination"})
        .transform(columns.derive, derived_cols)
        .transform(columns.drop, "origin_country_name", "flight_count", "file_name")
        .transform(columns.convert, {"count2": "bigint"})
        .transform(columns.project, *wanted)
    )


def rare_routes(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[Expression] = RARE_ROUTE_CONDITIONS,
) -> DataFrame:
    """Return route records matching all conditions (default: under two flights, not from Croatia)."""
    return keep(FLIGHT_SUMMARY.read(spark, data_dir), *conditions)


def even_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one number per flight record, starting at 0, and keep the even ones."""
    numbers_df = number_sequence(spark, FLIGHT_SUMMARY.read(spark, data_dir).count())
    return keep(numbers_df, F.col("number") % 2 == 0)


def flight_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the flight table in one row, with exact distinct counts of countries and routes."""
    return routes.route_overview(FLIGHT_SUMMARY.read(spark, data_dir))


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origin and destination pairs."""
    return FLIGHT_SUMMARY.read(spark, data_dir).select(*routes.ROUTE_COLUMNS).distinct()


def flights_sorted(
    spark: SparkSession, data_dir: str, order: str = "flight_count, dest_country_name"
) -> DataFrame:
    """Sort the flight table globally and add row numbers."""
    return ordering.sort_with_row_numbers(
        FLIGHT_SUMMARY.read(spark, data_dir), [order, TIE_BREAKERS]
    )


def busiest_flight_rows(
    spark: SparkSession,
    data_dir: str,
    order: str = "flight_count desc, dest_country_name asc",
    count: int = 6,
) -> DataFrame:
    """Return the top records, ranked by flight count or by a custom sort order string."""
    return ordering.top_rows(
        FLIGHT_SUMMARY.read(spark, data_dir), [order, TIE_BREAKERS], count
    )


def flight_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return a few flight records without a full table scan."""
    return ordering.preview(FLIGHT_SUMMARY.read(spark, data_dir), count)

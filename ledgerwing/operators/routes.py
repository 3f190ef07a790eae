"""Flight route aggregations. Country names are matched exactly, and null forms its own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import alias_columns
from ledgerwing.operators.combine import append
from ledgerwing.operators.ordering import top_rows

ROUTE_COLUMNS = ("origin_country_name", "dest_country_name")


def destination_counts(routes_df: DataFrame) -> DataFrame:
    """Count the records per destination as ``route_count``."""
    return routes_df.groupBy("dest_country_name").agg(F.count("*").alias("route_count"))


def top_destinations(routes_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` destinations by flights (``destination_total``), breaking ties by name."""
    total = F.sum("flight_count").alias("destination_total")
    totals_df = routes_df.groupBy("dest_country_name").agg(total)
    return top_rows(totals_df, "destination_total desc, dest_country_name", n)


def route_overview(routes_df: DataFrame) -> DataFrame:
    """Return one row with the row count, max and mean flight count, and exact distinct counts.

    Three distinct counts in one aggregation would make Spark expand every row into four.
    Pre-aggregating by route limits the expansion's input to one row per route.
    """
    per_route_df = routes_df.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("records"),
        F.count("flight_count").alias("counted"),
        F.sum("flight_count").alias("flights"),
        F.max("flight_count").alias("most"),
    )
    return per_route_df.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("row_count"),
        F.max("most").alias("max_count"),
        F.try_divide(F.sum("flights"), F.sum("counted")).alias("avg_count"),
        F.count_distinct("dest_country_name").alias("distinct_destinations"),
        F.count_distinct(F.struct("origin_country_name")).alias("distinct_origins"),
        F.count("*").alias("distinct_routes"),
    )


def yearly_feed_totals(**feeds: DataFrame) -> DataFrame:
    """Union the feeds and compute ``<feed>_rows`` and ``total_flights`` per year and destination.

    ``summary_year`` is parsed from file names like ``desk/2015-summary.csv``, or null if no match.
    """
    routes_df = append(
        *(df.withColumn("feed", F.lit(name)) for name, df in feeds.items())
    )
    measures = {f"{name}_rows": F.count_if(F.col("feed") == name) for name in feeds}
    measures["total_flights"] = F.sum("flight_count")
    year = F.regexp_extract("file_name", r"(\d{4})-summary", 1).try_cast("int")
    return routes_df.groupBy(year.alias("summary_year"), "dest_country_name").agg(
        *alias_columns(measures)
    )

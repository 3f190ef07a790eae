"""Windowed customer spend aggregations shared by batch, merge and streaming jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.names import alias_columns, parse_sort_keys
from ledgerwing.operators.ordering import top_rows

COST_DECIMALS = 4
SPEND_INPUT_COLUMNS = ("customer_id", "invoice_date", "quantity", "unit_price")

# Largest purchases first; the remaining keys break ties deterministically.
COST_DESC_ORDER = (
    "total_cost desc nulls last, window_start asc, customer_id asc nulls first"
)


class Measure(NamedTuple):
    """A SQL aggregate over invoice lines and the function that merges its partial results."""

    of_lines: str
    merged_by: str


MEASURES = {
    "total_cost": Measure("sum(quantity * unit_price)", "sum"),
    "line_count": Measure("count(*)", "sum"),
    "last_file_date": Measure("max(file_date)", "max"),
}


def line_cost() -> Column:
    """Compute an invoice line's cost: negative for returns, null if quantity or price is null."""
    return F.col("quantity") * F.col("unit_price")


def spend_totals(
    lines: DataFrame, duration: str = "1 day", measures: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``total_cost`` and the requested ``MEASURES`` per customer and ``invoice_date`` window.

    Guests (null ``customer_id``) form one group, and lines with a null date are dropped. Map-side
    aggregation means a skewed customer key shuffles only one row per task and window. Totals
    keep full precision so they can be re-aggregated later; see :func:`round_totals`.
    """
    aggs = {name: F.expr(MEASURES[name].of_lines) for name in ("total_cost", *measures)}
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    windowed_df = lines.withColumn("window", F.window("invoice_date", duration))
    if not lines.isStreaming:
        # Flat grouping keys hash faster; the window struct is only needed for watermarking.
        return windowed_df.groupBy("customer_id", *alias_columns(bounds)).agg(
            *alias_columns(aggs)
        )
    totals_df = windowed_df.groupBy("customer_id", "window").agg(*alias_columns(aggs))
    return totals_df.select("customer_id", *alias_columns(bounds), *aggs)


def round_totals(totals_df: DataFrame) -> DataFrame:
    """Round ``total_cost`` to the precision used in reports."""
    return totals_df.withColumn("total_cost", F.round("total_cost", COST_DECIMALS))


def top_purchases(totals_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` largest totals, with their rank in ``place``."""
    return top_rows(round_totals(totals_df), COST_DESC_ORDER, n)


def top_purchase_per_customer(totals_df: DataFrame) -> DataFrame:
    """Return each customer's largest total, breaking ties by earliest window.

    Spark pushes down the rank limit, so each task shuffles only its top row per customer.
    """
    window = Window.partitionBy("customer_id").orderBy(
        *parse_sort_keys(COST_DESC_ORDER)
    )
    ranked_df = round_totals(totals_df).withColumn(
        "_place", F.row_number().over(window)
    )
    return ranked_df.filter("_place = 1").drop("_place")

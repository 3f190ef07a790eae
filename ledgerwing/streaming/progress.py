"""A persistent log summarizing the live spend table after each micro-batch of a file stream."""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.operators.spend import round_totals
from ledgerwing.sources import storage
from ledgerwing.sources.tables import create_dataframe
from ledgerwing.sources.unpacking import PartFile

_LOG_ENTRY_SCHEMA = "batch int, customer_days bigint, top_customer_id bigint, top_day date, top_total double"
_TOP_SPEND_EXPR = """
    min(struct(-total_cost AS falling, window_start, customer_id, total_cost))
    FILTER (WHERE total_cost IS NOT NULL)
"""
_TOP_SPEND_FIELDS = """
    top.customer_id AS top_customer_id,
    to_date(top.window_start) AS top_day,
    top.total_cost AS top_total
"""


def log_batch(
    log_dir: str, batch_id: int, live_df: DataFrame, changed_df: DataFrame | None = None
) -> None:
    """Write a one-line JSON summary of the live totals, unless the batch is already logged.

    ``changed_df`` holds the few totals that the batch upserted, each with an ``is_new`` flag.
    It is used to update the previous entry incrementally, unless the top total has decreased.
    """
    spark = live_df.sparkSession
    path, previous_path = (
        f"{log_dir}/{batch:012d}.json" for batch in (batch_id, batch_id - 1)
    )
    if storage.exists(spark, path):
        return
    entry = None
    if changed_df is not None and storage.exists(spark, previous_path):
        entry = _update_entry(
            json.loads(storage.read_text(spark, previous_path)),
            round_totals(changed_df),
        )
    entry = entry or _summary(live_df, F.count("*").alias("customer_days"))
    storage.publish_text(spark, path, json.dumps(entry | {"batch": batch_id}))


def _summary(totals_df: DataFrame, *extra_aggs: Column) -> dict:
    """Return the top spend row and extra aggregates as a dict of JSON values, omitting nulls."""
    agg_df = totals_df.agg(
        F.expr(_TOP_SPEND_EXPR).alias("top"), F.struct(*extra_aggs).alias("others")
    )
    return json.loads(
        agg_df.selectExpr(f"to_json(struct({_TOP_SPEND_FIELDS}, others.*))").collect()[
            0
        ][0]
    )


def _update_entry(previous: dict, changed_df: DataFrame) -> dict | None:
    """Return the incrementally updated entry, or None if an unchanged row may now rank first."""
    is_top_day = F.to_date("window_start") == F.lit(previous.get("top_day")).cast(
        "date"
    )
    is_previous_top = is_top_day & F.col("customer_id").eqNullSafe(
        previous.get("top_customer_id")
    )
    counts = F.count_if("is_new").alias("added"), F.count_if(is_previous_top).alias(
        "leaders"
    )
    candidate = _summary(changed_df.coalesce(1), *counts)
    count_update = {"customer_days": previous["customer_days"] + candidate.pop("added")}
    previous_top_changed = candidate.pop("leaders")
    if _entry_sort_key(candidate) <= _entry_sort_key(previous):
        return candidate | count_update
    return None if previous_top_changed else previous | count_update


def _entry_sort_key(entry: dict) -> tuple:
    """Return a sort key matching ``_TOP_SPEND_EXPR``: descending totals, NaN, then missing."""
    if "top_total" not in entry:
        return (2,)
    total = float(entry["top_total"])
    customer_id = entry.get("top_customer_id", -math.inf)
    descending_key = (1, 0) if math.isnan(total) else (0, -total)
    return *descending_key, entry["top_day"], customer_id


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the log entries written so far. Safe to call while the stream is running."""
    paths = [log_dir] if storage.exists(spark, log_dir) else []
    return (
        spark.read.schema(_LOG_ENTRY_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .json(paths)
    )


def get_progress_by_file(
    log_df: DataFrame, parts: Sequence[PartFile], files_per_batch: int
) -> DataFrame:
    """Return each ``file_name`` with its ``line_count`` and the log entry of its final batch.

    ``parts`` lists the part files in streaming order. ``batch_no`` is 1-based and counts only
    the batches that completed a file.
    """
    last_batch_ids, line_counts = {}, Counter()
    for index, (name, line_count) in enumerate(parts):
        last_batch_ids[name] = index // files_per_batch
        line_counts[name] += line_count
    batch_numbers = {
        batch_id: n
        for n, batch_id in enumerate(dict.fromkeys(last_batch_ids.values()), 1)
    }
    rows = [
        (batch_id, batch_numbers[batch_id], name, line_counts[name])
        for name, batch_id in last_batch_ids.items()
    ]
    schema = "batch int, batch_no int, file_name string, line_count bigint"
    return (
        create_dataframe(log_df.sparkSession, rows, schema)
        .join(log_df, "batch")
        .drop("batch")
    )

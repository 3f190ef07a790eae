"""The customer spend table, updated incrementally by batch merges and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.spend import MEASURES, spend_totals
from ledgerwing.sources.keyed_table import KeyedTable


def open_spend_table(path: str, like: DataFrame) -> KeyedTable:
    """Open a new or existing spend table at ``path`` for totals with the schema of ``like``.

    The table is partitioned by day, so compaction rewrites only the days with new invoice lines.
    """
    rules = {
        name: MEASURES[name].merged_by for name in like.columns if name in MEASURES
    }
    return KeyedTable(
        like.sparkSession, path, like.schema, rules, F.to_date("window_start")
    )


def merge_invoice_batch(path: str, lines_df: DataFrame, batch_name: str) -> KeyedTable:
    """Merge a batch of invoice lines into the spend and ``line_count`` totals at ``path``.

    Late-arriving lines are added to existing days. The merge is idempotent on ``batch_name``: a
    replayed batch is skipped without being read.
    """
    totals_df = _spend_totals_with_line_count(lines_df)
    table = open_spend_table(path, like=totals_df)
    table.add(totals_df, {batch_name: 0})
    table.fold()
    return table


def merge_daily_files(path: str, lines_df: DataFrame) -> KeyedTable:
    """Like :func:`merge_invoice_batch`, but merge only ``file_date`` values not yet applied.

    The table tracks the line count of every daily file, so batches may overlap or group files
    differently between runs. Raises ``ValueError`` if a file is replayed with a different count.
    """
    table = open_spend_table(path, like=_spend_totals_with_line_count(lines_df))
    applied_counts = table.applied()
    incoming_counts = {
        str(day): count
        for day, count in lines_df.groupBy("file_date").count().collect()
    }
    if changed_days := sorted(
        day
        for day, count in incoming_counts.items()
        if applied_counts.get(day, count) != count
    ):
        raise ValueError(
            f"These daily files have changed since they were merged: {changed_days}"
        )
    if new_counts := {
        day: count
        for day, count in incoming_counts.items()
        if day not in applied_counts
    }:
        date_literals = ", ".join(f"DATE '{day}'" for day in new_counts)
        table.add(
            _spend_totals_with_line_count(
                lines_df.filter(f"file_date IN ({date_literals})")
            ),
            new_counts,
        )
    table.fold()
    return table


def _spend_totals_with_line_count(lines_df: DataFrame) -> DataFrame:
    return spend_totals(lines_df, measures=["line_count"])

"""Batch, incremental and streaming jobs that aggregate daily spend per customer.

The streaming jobs process the stored history and return the final result; ``ledgerwing watch``
runs the same streams continuously on new files. Jobs that write a table use ``target``, which
defaults to a path in the shared directory. ``files_per_batch`` is passed to the stream unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.names import parse_sort_keys
from ledgerwing.operators.spend import (
    COST_DESC_ORDER,
    SPEND_INPUT_COLUMNS,
    top_purchases,
    top_purchase_per_customer,
    round_totals,
    spend_totals,
)
from ledgerwing.plans.invoice_files import invoice_csv_load
from ledgerwing.sources import feeds, storage
from ledgerwing.sources.csv_files import read_csv, record_schema, stream_csv
from ledgerwing.sources.file_stream import micro_batch_settings
from ledgerwing.sources.spend_table import merge_daily_files, open_spend_table
from ledgerwing.sources.tables import INVOICE_LINES
from ledgerwing.sources.text_files import ArchivedFiles, FolderFiles, open_files
from ledgerwing.sources.unpacking import unpack_csv
from ledgerwing.sources.workspace import resolve_output_path, scratch_folder
from ledgerwing.streaming import arrivals, progress
from ledgerwing.streaming.sinks import await_query
from ledgerwing.streaming.spend import (
    GRACE_DAYS,
    LIVE_TABLE,
    get_top_live_purchases,
    start_closed_days,
    start_live_spend,
    start_spend_upserts,
)

DELIVERED_COLUMNS = (*SPEND_INPUT_COLUMNS, "file_date")
SECOND_DELIVERY = "2011-07-01"
HEADER_LINE = ",".join(feeds.INVOICE_HEADER)


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return INVOICE_LINES.read(spark, data_dir).select(*DELIVERED_COLUMNS)


def _split_into_two_batches(
    lines: DataFrame, second_from: str
) -> tuple[DataFrame, DataFrame]:
    in_first_batch = F.col("file_date") < F.lit(second_from).cast("date")
    return lines.filter(in_first_batch), lines.filter(~in_first_batch)


def _read_csv_stream(
    files: FolderFiles, files_per_batch: int, header: str | None
) -> DataFrame:
    """Stream invoice CSV files. Mid-file headers have no date, so skipping them alters no total."""
    schema = record_schema(read_csv(files, feeds.INVOICE_SCHEMA))
    return stream_csv(files, schema, files_per_batch, header)


def _run_spend_upserts(
    home: str, lines: DataFrame, measures: Sequence[str]
) -> DataFrame:
    table = open_spend_table(home, like=spend_totals(lines, measures=measures))
    table.fold()
    return round_totals(table.read())


def _filter_new_file_lines(inbox: str, lines: DataFrame) -> DataFrame:
    """Return the lines whose file date is not yet present in the inbox."""
    if not storage.exists(lines.sparkSession, inbox):
        return lines
    existing_lines = lines.sparkSession.read.schema(lines.schema).parquet(inbox)
    existing_dates = existing_lines.agg(F.collect_set("file_date")).scalar()
    return lines.filter(~F.array_contains(existing_dates, F.col("file_date")))


def top_customer_days(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Rank the top ``count`` daily spend totals across all customers."""
    return top_purchases(spend_totals(INVOICE_LINES.read(spark, data_dir)), count)


def customer_peak_hours(
    spark: SparkSession, data_dir: str, duration: str = "1 hour"
) -> DataFrame:
    """Return each customer's highest-spend time window, one hour long by default."""
    return top_purchase_per_customer(
        spend_totals(INVOICE_LINES.read(spark, data_dir), duration)
    )


def invoice_csv_daily_spend(
    spark: SparkSession, data_dir: str, pattern: str | None = None
) -> DataFrame:
    """Aggregate the daily CSV files by customer and day, sorted by descending spend."""
    totals = spend_totals(invoice_csv_load(spark, data_dir, pattern))
    return round_totals(totals).orderBy(*parse_sort_keys(COST_DESC_ORDER))


def daily_spend_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    second_from: str = SECOND_DELIVERY,
    target: str | None = None,
) -> DataFrame:
    """Merge two batches into a stored spend table, replaying the second to show idempotency.

    The result matches a full recompute: late-arriving lines update existing days, and no daily
    file is merged twice. Rerunning with the same ``target`` merges only new files.
    """
    first_batch, second_batch = _split_into_two_batches(
        _read_invoice_lines(spark, data_dir), second_from
    )
    target = target or resolve_output_path(spark, "daily-spend")
    for batch in (first_batch, second_batch, second_batch):
        table = merge_daily_files(target, batch)
    return round_totals(table.read())


def invoice_csv_stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    files_per_batch: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Stream the daily CSV files into the live table ``customer_purchases``.

    An archived feed is first unpacked into individual files.
    """
    files = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    output_dir = resolve_output_path(spark, "live-spend", target)
    with scratch_folder(spark, "inbox") as temp_dir:
        header = HEADER_LINE if isinstance(files, ArchivedFiles) else None
        if header:
            files, _ = unpack_csv(files, f"{temp_dir}/csv", header)
        lines = _read_csv_stream(files, files_per_batch, header)
        with micro_batch_settings(spark, output_dir):
            await_query(start_live_spend(lines, output_dir, catch_up=True))
    return spark.table(LIVE_TABLE)


def invoice_csv_stream_progress(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = None,
    files_per_batch: int = 1,
    target: str | None = None,
) -> DataFrame:
    """Stream the daily CSVs in name order, logging the live table's size and top row per batch.

    The top row has the largest total; ties are broken by earliest day, then lowest customer ID,
    nulls first. Files in the same micro-batch share its batch number and metrics.
    """
    source = open_files(spark, data_dir, feeds.INVOICE_CSV, pattern)
    output_dir = resolve_output_path(spark, "live-spend", target)
    with scratch_folder(spark, "inbox") as temp_dir:
        files, parts = unpack_csv(
            source, f"{temp_dir}/csv", HEADER_LINE, order_matters=True
        )
        lines = _read_csv_stream(files, files_per_batch, HEADER_LINE)
        with micro_batch_settings(spark, output_dir):
            await_query(
                start_live_spend(
                    lines, output_dir, catch_up=True, log=f"{output_dir}/log"
                )
            )
    return progress.get_progress_by_file(
        progress.read_log(spark, f"{output_dir}/log"), parts, files_per_batch
    )


def stream_top_customer_days(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    files_per_batch: int = arrivals.FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Stream the invoice table into a live spend table, and rank its top daily totals with SQL."""
    lines = _read_invoice_lines(spark, data_dir)
    output_dir = resolve_output_path(spark, "live-spend", target)
    with scratch_folder(spark, "inbox") as temp_dir:
        stream = arrivals.replay_as_stream(
            lines, "file_date", f"{temp_dir}/lines", files_per_batch
        )
        await_query(start_live_spend(stream, output_dir, catch_up=True))
    return get_top_live_purchases(spark, count)


def stream_daily_spend_upsert(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = arrivals.FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Stream the invoice table into a stored spend table, upserting each batch's changed rows."""
    lines = _read_invoice_lines(spark, data_dir)
    output_dir = resolve_output_path(spark, "daily-spend", target)
    with scratch_folder(spark, "inbox") as temp_dir:
        stream = arrivals.replay_as_stream(
            lines, "file_date", f"{temp_dir}/lines", files_per_batch
        )
        await_query(
            start_spend_upserts(stream, output_dir, ["last_file_date"], catch_up=True)
        )
    return _run_spend_upserts(output_dir, lines, ["last_file_date"])


def stream_daily_spend_restart(
    spark: SparkSession,
    data_dir: str,
    second_from: str = SECOND_DELIVERY,
    files_per_batch: int = arrivals.FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Run the spend stream on one batch, restart it on a second, then restart with no new data.

    The inbox, processed files and running totals are all tracked in the stream's output
    directory. Rerunning with the same ``target`` stages and reads only new daily files.
    """
    lines = _read_invoice_lines(spark, data_dir)
    output_dir = target or resolve_output_path(spark, "daily-spend")
    inbox = f"{output_dir}/inbox"

    def process_available_files() -> None:
        stream = arrivals.watch(spark, inbox, lines.schema, files_per_batch)
        await_query(
            start_spend_upserts(stream, output_dir, ["line_count"], catch_up=True)
        )

    for batch in _split_into_two_batches(lines, second_from):
        arrivals.write_to_inbox(_filter_new_file_lines(inbox, batch), inbox)
        process_available_files()
    process_available_files()
    return _run_spend_upserts(output_dir, lines, ["line_count"])


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    grace_days: int = GRACE_DAYS,
    files_per_batch: int = arrivals.FILES_PER_BATCH,
    target: str | None = None,
) -> DataFrame:
    """Stream lines in file date order, writing each customer's daily total once it is final."""
    lines = _read_invoice_lines(spark, data_dir)
    output_dir = resolve_output_path(spark, "closed-days", target)
    with scratch_folder(spark, "inbox") as temp_dir:
        inbox = f"{temp_dir}/lines"
        stream = arrivals.replay_as_stream(
            lines, "file_date", inbox, files_per_batch, order_matters=True
        )
        await_query(start_closed_days(stream, output_dir, grace_days, catch_up=True))
    return spark.read.schema(spend_totals(lines).schema).parquet(output_dir)

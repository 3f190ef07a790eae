"""Daily customer spend from a stream of invoice lines.

Each query stores its table and checkpoint under one ``home`` directory so that they share a
lifecycle. A query restarted with the same ``home`` resumes where it stopped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwing.functions.dates import timestamp_to_ntz, ntz_to_timestamp
from ledgerwing.operators.spend import (
    COST_DESC_ORDER,
    SPEND_INPUT_COLUMNS,
    round_totals,
    spend_totals,
)
from ledgerwing.sources.spend_table import open_spend_table
from ledgerwing.sources.tables import register_temp_view
from ledgerwing.streaming.progress import log_batch
from ledgerwing.streaming.sinks import start_appends, start_upserts

LIVE_TABLE = "customer_purchases"
GRACE_DAYS = 3


def _checkpoint_path(home: str) -> str:
    """Return the checkpoint path. The leading underscore hides it from readers of the table."""
    return f"{home}/_progress"


def start_live_spend(
    lines: DataFrame,
    home: str,
    name: str = LIVE_TABLE,
    catch_up: bool = False,
    after_batch: Callable[[int, DataFrame], object] | None = None,
    log: str | None = None,
) -> StreamingQuery:
    """Expose all spend totals as a temp view, created at startup and refreshed after every batch.

    Late data is never dropped, so the totals grow without bound and are stored in a table rather
    than in memory or streaming state. ``after_batch`` receives the batch ID and the current live
    table. If set, the ``log`` directory records the row count and top spend row after each batch.
    """
    table = open_spend_table(home, like=spend_totals(lines))

    def refresh_view(batch_id: int) -> None:
        live_df = register_temp_view(round_totals(table.read()), name)
        if log:
            log_batch(log, batch_id, live_df, table.last_changed())
        if after_batch:
            after_batch(batch_id, live_df)

    register_temp_view(round_totals(table.read()), name)
    input_df = lines.select(*SPEND_INPUT_COLUMNS)
    return start_upserts(
        input_df, spend_totals, table, _checkpoint_path(home), refresh_view, catch_up
    )


def start_spend_upserts(
    lines: DataFrame, home: str, measures: Sequence[str] = (), catch_up: bool = False
) -> StreamingQuery:
    """Upsert spend totals and any additional measures into a stored table."""
    aggregate_fn = partial(spend_totals, measures=measures)
    table = open_spend_table(home, like=aggregate_fn(lines))
    return start_upserts(
        lines, aggregate_fn, table, _checkpoint_path(home), catch_up=catch_up
    )


def start_closed_days(
    lines: DataFrame, home: str, grace_days: int = GRACE_DAYS, catch_up: bool = False
) -> StreamingQuery:
    """Append each row of :func:`finalized_daily_totals` to a Parquet table exactly once."""
    return start_appends(
        finalized_daily_totals(lines, grace_days),
        home,
        _checkpoint_path(home),
        catch_up,
    )


def get_top_live_purchases(
    spark: SparkSession, limit: int, name: str = LIVE_TABLE
) -> DataFrame:
    """Return the top totals as of the last completed batch; the stream may still be running."""
    return spark.sql(
        f"""
        WITH largest AS (SELECT * FROM IDENTIFIER(:name) ORDER BY {COST_DESC_ORDER} LIMIT :count)
        SELECT row_number() OVER (ORDER BY {COST_DESC_ORDER}) AS place, * FROM largest
        """,
        args={"name": name, "count": limit},
    )


def finalized_daily_totals(lines: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Emit each customer's daily total once, then evict it to keep streaming state bounded.

    Only lines delivered within ``grace_days`` of their invoice date count. A day is finalized once
    event time reaches ``grace_days`` past its end. Batches must arrive in ``file_date`` order so
    that no eligible line falls behind the watermark and batch boundaries do not affect the result.
    """
    is_on_time = F.datediff("file_date", "invoice_date").between(0, grace_days)
    # Watermarks require TIMESTAMP, so treat local shop times as UTC and convert back afterwards.
    on_time_df = lines.filter(is_on_time).withColumn(
        "invoice_date", ntz_to_timestamp(F.col("invoice_date"))
    )
    totals_df = spend_totals(
        on_time_df.withWatermark("invoice_date", f"{grace_days * 24} hours")
    )
    window_bounds = {
        name: timestamp_to_ntz(F.col(name)) for name in ("window_start", "window_end")
    }
    return round_totals(totals_df.withColumns(window_bounds))

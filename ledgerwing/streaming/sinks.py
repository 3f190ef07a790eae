"""Start streaming queries that store their progress and state in a checkpoint directory.

A query restarted with the same checkpoint resumes where it stopped. With ``catch_up`` it processes
the files available at startup and then terminates; otherwise it runs until it is stopped.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwing.session import settings, get_shuffle_partitions
from ledgerwing.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

COMPACTION_INTERVAL_BATCHES = 50
_POLL_INTERVAL_SECONDS = 10


def _start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    catch_up: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query. Its first run permanently sets the number of state partitions.

    Each state partition commits a file in every batch, and they are never coalesced.
    """
    spark = stream_df.sparkSession
    num_partitions = state_partitions or get_shuffle_partitions(spark)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return (writer.trigger(availableNow=True) if catch_up else writer).start()


def await_query(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to terminate, propagate any failure, and always stop it on exit.

    Spark silently drops rows behind the watermark, so log a warning for each affected batch.
    """
    last_warned_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in (
                p for p in query.recentProgress if p.batchId > last_warned_id
            ):
                if any(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ):
                    log.warning(
                        "Batch %d dropped rows of windows that had closed",
                        progress.batchId,
                    )
                    last_warned_id = progress.batchId
    finally:
        query.stop()
    return query


def _get_query_id(batch_df: DataFrame, checkpoint_dir: str) -> str:
    """Identify the writer by its query ID, which, like batch IDs, is scoped to the checkpoint."""
    return (
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        or checkpoint_dir
    )


def start_upserts(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint_dir: str,
    after_batch: Callable[[int], object] | None = None,
    catch_up: bool = False,
    compaction_interval: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Merge each batch's totals into a stored table exactly once, then call ``after_batch``.

    The query is stateless regardless of key cardinality, and a batch writes only its own totals.
    The table is compacted every ``compaction_interval`` batches to bound read amplification.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            aggregate_fn(batch_df), {_get_query_id(batch_df, checkpoint_dir): batch_id}
        )
        if (batch_id + 1) % compaction_interval == 0:
            table.fold()
        if after_batch:
            after_batch(batch_id)

    return _start_query(
        stream_df,
        stream_df.writeStream.foreachBatch(write_batch),
        checkpoint_dir,
        catch_up,
    )


def start_appends(
    stream_df: DataFrame, path: str, checkpoint_dir: str, catch_up: bool = False
) -> StreamingQuery:
    """Append each finalized row to a Parquet table exactly once."""
    writer = (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    return _start_query(stream_df, writer, checkpoint_dir, catch_up)


def start_memory_table(
    totals_df: DataFrame, name: str, checkpoint_dir: str, catch_up: bool = False
) -> StreamingQuery:
    """Write totals to a memory sink in complete mode. Intended for a small, fixed key set."""
    writer = (
        totals_df.writeStream.outputMode("complete").format("memory").queryName(name)
    )
    return _start_query(totals_df, writer, checkpoint_dir, catch_up, state_partitions=1)

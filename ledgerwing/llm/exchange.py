"""Corpus-wide n-gram lookups, shuffled as packed requests and responses.

A corpus has about as many distinct n-grams as words, so one row per n-gram would make the shuffle
several times larger than the text. Instead, each batch of documents sends each distinct n-gram
once, as a 32-bit local key in one ``marks`` array per shard of the hash range. A very frequent
n-gram therefore costs one key per batch, and its shard streams those keys instead of holding them
in memory. Batches and shards grow in number with the corpus, not in size, so at any scale fewer
than one n-gram in a thousand has a key collision within its shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.llm.arrays import (
    ROW_BYTES,
    SLICE_BYTES,
    to_list_array,
    flat,
    list_lengths,
    is_run_start,
)
from ledgerwing.llm.expressions import text_or_empty
from ledgerwing.sources.workspace import checkpoint

PACKED = "shard int, marks array<int>, counts array<int>"
ANSWERS = "batch bigint, shard int, answers array<{}>"
# A shard's rows are aggregated in chunks of this many bytes. A typical shard fits in one chunk.
GATHER_BYTES = 32 << 20


@dataclass(frozen=True)
class ShardingPlan:
    """The number of document batches and n-gram shards.

    Batches may send their requests in several ``waves``. Each wave's responses are checkpointed and
    its much larger requests freed before the next wave, at the cost of an extra shuffle of the texts.
    """

    batches: int
    shards: int
    waves: int = 1


def plan_sharding(docs: DataFrame, shard_text_bytes: int) -> ShardingPlan:
    """Derive batch and shard counts from the total text size, with at least one of each per core."""
    total_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_batches = math.ceil(total_bytes / SLICE_BYTES)
    n_shards = math.ceil(total_bytes / shard_text_bytes)
    return ShardingPlan(max(n_batches, n_cores), max(n_shards, n_cores))


def get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard by its upper 32 bits. Sorted hashes give sorted shard ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )


def get_local_keys(hashes: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each hash, used as its key within a shard."""
    return hashes.astype(np.int32)


def pack_by_shard(hashes: np.ndarray, counts: np.ndarray, n_shards: int) -> pa.Table:
    """Pack distinct hashes, already sorted by shard, and their counts into ``PACKED`` rows."""
    shard_ids = get_shard_ids(hashes, n_shards)
    starts = np.flatnonzero(is_run_start(shard_ids))
    lengths = np.diff(starts, append=len(shard_ids))
    keys = to_list_array(get_local_keys(hashes), lengths)
    counts = to_list_array(counts.astype(np.int32), lengths)
    return pa.table({"shard": shard_ids[starts], "marks": keys, "counts": counts})


def sum_counts_by_key(
    record_batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct keys and total counts, retaining only these in memory."""
    keys = np.zeros(0, np.int32)
    totals = np.zeros(0, np.int32)
    for packed, _ in _buffer_batches(record_batches):
        keys, indices = _sort_with_indices(np.append(keys, flat(packed["marks"])))
        counts = np.append(totals, flat(packed["counts"]))[indices]
        starts = np.flatnonzero(is_run_start(keys))
        keys = keys[starts]
        totals = np.add.reduceat(counts, starts, dtype=np.int64)
    return keys, totals


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build ``ANSWERS`` rows that return one value per packed key to the requesting batches."""
    lists = to_list_array(values, list_lengths(requests["marks"]))
    return requests.select(["batch", "shard"]).append_column("answers", lists)


def respond_with_totals(
    record_batches: Iterator[pa.RecordBatch], top: int
) -> Iterator[pa.RecordBatch]:
    """Respond to a shard's requests with each key's total count as int16, capped at ``top``.

    Once all of a request's keys reach ``top``, its response is final and is emitted immediately.
    An n-gram therefore keeps at most ``top`` requests pending, however frequent it is.
    """
    pending, capped_keys = [], np.zeros(0, np.int32)
    for packed, is_last in _buffer_batches(record_batches):
        requests = pa.concat_tables([*pending, packed])
        keys, inverse = np.unique(flat(requests["marks"]), return_inverse=True)
        totals = np.minimum(np.bincount(inverse, flat(requests["counts"])), top).astype(
            np.int16
        )
        totals[np.isin(keys, capped_keys)] = top
        responses = build_responses(requests, totals[inverse])
        if not is_last:
            lengths = list_lengths(requests["marks"])
            is_resolved = (
                np.minimum.reduceat(totals[inverse], np.cumsum(lengths) - lengths)
                == top
            )
            responses = responses.filter(is_resolved)
            pending = [requests.filter(~is_resolved)]
            capped_keys = np.union1d(capped_keys, keys[totals == top])
        yield from responses.to_batches()


def get_batch_texts(batch: pa.Table) -> pa.Array:
    """Return a batch's texts as a single array, with nulls replaced by empty strings."""
    return batch["text"].combine_chunks().fill_null("")


def query_shards(
    docs: DataFrame,
    plan: ShardingPlan,
    request_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    respond_fn: Callable[[DataFrame], DataFrame],
    finalise_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Send each batch's n-grams to their shards, then cogroup the batch with the responses.

    ``request_fn`` returns a batch's distinct hashes, sorted by shard, and their counts.
    ``respond_fn`` turns these requests into responses, shard by shard. ``finalise_fn`` receives the
    batch and one value per hash. Rows are assigned to batches deterministically by ``doc_id`` and
    ``text``, so the assignment is stable across task retries.
    """

    def build_requests(key: tuple, batch: pa.Table) -> pa.Table:
        packed = pack_by_shard(*request_fn(batch), plan.shards)
        return packed.append_column("batch", pa.repeat(key[0], len(packed)))

    def apply_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return finalise_fn(
            batch.drop_columns("batch"), flat(responses.sort_by("shard")["answers"])
        )

    def get_responses(df: DataFrame) -> DataFrame:
        return respond_fn(
            df.groupBy("batch").applyInArrow(build_requests, f"{PACKED}, batch bigint")
        )

    batched = docs.withColumn(
        "batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(plan.batches))
    )
    if plan.waves == 1:
        responses = get_responses(batched)
    else:
        waves = (
            batched.filter(F.col("batch") % plan.waves == n) for n in range(plan.waves)
        )
        responses = reduce(
            DataFrame.union, (checkpoint(get_responses(wave)) for wave in waves)
        )
    return (
        batched.groupBy("batch")
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(apply_responses, schema)
    )


def _sort_with_indices(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and original indices. Sorting both as one int64 is faster than argsort."""
    packed = marks.astype(np.int64)
    packed <<= 32
    packed |= np.arange(len(marks), dtype=np.int32)
    packed.sort()
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _buffer_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield a shard's rows as ``(table, is_last)`` chunks of about ``GATHER_BYTES``."""
    buffer, buffered_bytes = [], 0
    for record_batch in record_batches:
        if buffered_bytes >= GATHER_BYTES:
            yield pa.Table.from_batches(buffer), False
            buffer, buffered_bytes = [], 0
        buffer.append(record_batch)
        buffered_bytes += record_batch.nbytes
    yield pa.Table.from_batches(buffer), True

"""Grouped processing: stream potentially large groups, and load size-bounded tiles in full."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwing.llm.arrays import is_run_start


def iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a stream of batches sorted by ``key`` into one stream per key value."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(keys)), len(batch)]
            ):
                yield keys[start], batch[start:stop]

    for _, runs in groupby(iter_runs(), key=lambda run: run[0]):
        yield (batch_slice for _, batch_slice in runs)


def apply_per_group(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each ``key`` group through ``func``, sorted by ``order`` with nulls first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_batches in iter_groups(batches, key):
            yield from func(group_batches)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )


def apply_per_tile(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``tile`` group as a single batch. The caller must bound tile size.

    Most tiles are tiny, so many are sent to Python in each Arrow batch instead of one at a time.
    """
    return apply_per_group(
        df, "tile", lambda batches: func(pa.concat_batches(list(batches))), schema
    )

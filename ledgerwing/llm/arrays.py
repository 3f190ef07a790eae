"""Vectorised operations on Arrow string arrays, for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerwing.session import settings

# Texts are processed in slices because intermediate arrays take about 30 times the input size.
# Operations that benefit from repeated words use the larger slice size.
SLICE_BYTES, SMALL_SLICE_BYTES = 4 << 20, 1 << 20
ROW_BYTES = 16


def per_text(kernel: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply a vectorised kernel to the ``text`` column, one small slice at a time.

    Multiple such columns share one Python worker and one transfer of the texts.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            kernel(chunk) for chunk in iter_text_slices(texts, SMALL_SLICE_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_kernel, result_type)(F.col("text").cast("string"))


def per_text_streamed(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Like ``per_text``, but use large slices and stream the result of each one."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts):
                yield kernel(chunk)
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, result_type)(F.col("text").cast("string"))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to the size of one slice, for memory-constrained tasks."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield even slices of whole texts, about ``slice_bytes`` each, with nulls as empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    total = max(sizes.sum(), 1)
    splits = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes) - 1) * round(total / slice_bytes) // total)
        )
        + 1
    )
    for start, stop in pairwise([0, *splits.tolist(), len(texts)]):
        # Arrow produces wrong offsets when casting a sliced large_string array, so copy it first.
        yield pa.concat_arrays([texts[start:stop]]).fill_null("").cast(pa.string())


def hash_string_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and parent list index of every non-empty string."""
    encoded = lists.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]
    non_empty = hashes != xxh3_64_intdigest(b"")
    return hashes[non_empty], pc.list_parent_indices(lists).to_numpy()[non_empty]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every ASCII-lowercased word, in order."""
    return hash_string_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hashes bijectively. ``mix_hashes(ngram) ^ word`` is the hash of the extended n-gram."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def hash_shingles(
    word_hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``width``-word shingle's hash and text index. A shorter text is one shingle."""
    remaining = np.cumsum(np.bincount(text_indices))[text_indices] - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes.copy()
    for step in range(1, width):
        extended = mix_hashes(hashes[:-step]) ^ word_hashes[step:]
        np.copyto(hashes[:-step], extended, where=remaining[:-step] > step)
    is_shingle = (remaining >= width) | is_run_start(text_indices)
    return hashes[is_shingle], text_indices[is_shingle]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()

"""Build frequency-ordered shingle sets for adaptive prefix filtering.

With shingles sorted by ascending document frequency, two sets that share ``o`` shingles have ``m``
in common among the first ``size - o + m`` of each. A longer prefix means more postings to compare
but fewer candidates to verify, so each document uses the ``m`` with the lowest estimated cost (Wang,
Li and Feng, "Can we beat the prefix filtering?", 2012). The bound holds for any global ordering,
so the frequencies affect only performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerwing.llm.arrays import hash_shingles, hash_words, is_run_start
from ledgerwing.llm.exchange import (
    ANSWERS,
    query_shards,
    plan_sharding,
    respond_with_totals,
    get_batch_texts,
)

SHARD_TEXT_BYTES = 12 << 20
# Document frequencies are capped at this value.
MAX_FREQUENCY = np.iinfo(np.int16).max
# Approximate cost of verifying one candidate shingle, relative to comparing one posting.
VERIFY_COST = 0.25
# Thresholds are scaled to integer millionths so that comparisons are exact.
_THRESHOLD_SCALE = 1_000_000

SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, shingles array<bigint>, "
    "n_private bigint, matches bigint, lead array<bigint>, n_early bigint, rarity double"
)
_DETAILS_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "n_private": pa.int64(),
        "matches": pa.int64(),
        "lead": pa.list_(pa.int64()),
        "n_early": pa.int64(),
        "rarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of ``width``-word shingles at Jaccard similarity >= ``threshold``.

    ``max_matches`` caps the number of prefix shingles that a candidate can be required to share.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 8

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or self.max_matches < 1
            or not 0 < self._parts <= _THRESHOLD_SCALE
        ):
            raise ValueError(
                f"Expected positive counts and a threshold up to 1, got {self}"
            )

    def least_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(
            (sizes + other_sizes) * self._parts // -(self._parts + _THRESHOLD_SCALE)
        )

    def shortest_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum prefix length that guarantees a shared shingle with any similar set."""
        return sizes * (_THRESHOLD_SCALE - self._parts) // _THRESHOLD_SCALE + 1

    @property
    def _parts(self) -> int:
        return round(self.threshold * _THRESHOLD_SCALE)


def build_prefix_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``SETS_SCHEMA`` row per document.

    ``shingles`` is sorted by ascending frequency. The first ``n_private`` are unique to the document
    and cannot match. ``lead`` is the rest of the shortest prefix, and its first ``n_early`` shingles
    can match a set of equal or greater size. ``rarity`` is that prefix's mean inverse frequency.

    A document with no ``lead`` has no matches, so only its id and size are populated. Identical sets
    share a fingerprint; within a batch, only the one with the smallest id gets the other columns.
    """

    def count_batch_shingles(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, hash_idx, _ = _build_shingle_sets(batch, similarity.width)
        return hashes, np.bincount(hash_idx)

    def count_documents(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return respond_with_totals(requests, MAX_FREQUENCY)

    def aggregate_frequencies(requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy("shard").applyInArrow(
            count_documents, ANSWERS.format("smallint")
        )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return query_shards(
        texts_df,
        plan_sharding(texts_df, SHARD_TEXT_BYTES),
        count_batch_shingles,
        aggregate_frequencies,
        lambda batch, frequencies: _build_sets_table(
            batch.sort_by("doc_id"), frequencies, similarity
        ),
        SETS_SCHEMA,
    )


def choose_required_matches(
    frequencies: np.ndarray, shortest: int, max_matches: int
) -> int:
    """Return the lowest-cost number of required matches, given a set's ascending frequencies.

    Each candidate accounts for ``m`` of the postings that the prefix hits, so there are at most
    ``postings / m`` candidates. The cost of verifying each is proportional to the set's size.
    """
    n_postings = np.cumsum(frequencies[: shortest + max_matches - 1] - 1)[
        shortest - 1 :
    ]
    max_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return (
        int(np.argmin(n_postings + max_candidates * VERIFY_COST * len(frequencies))) + 1
    )


def _build_shingle_sets(
    batch: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's sorted distinct hashes, plus each set element's hash index and row index."""
    shingles, row_idx = hash_shingles(*hash_words(get_batch_texts(batch)), width)
    hashes, hash_idx = np.unique(shingles, return_inverse=True)
    entries = np.sort(row_idx << 32 | hash_idx)
    entries = entries[is_run_start(entries)]
    return hashes, entries & 0xFFFFFFFF, entries >> 32


def _build_sets_table(
    batch: pa.Table, frequencies: np.ndarray, similarity: SimilarityConfig
) -> pa.Table:
    hashes, hash_idx, row_idx = _build_shingle_sets(batch, similarity.width)
    sizes = np.bincount(row_idx, minlength=len(batch))
    n_private = np.bincount(row_idx[frequencies[hash_idx] == 1], minlength=len(batch))
    ends = np.cumsum(sizes)
    details, seen = [{} for _ in sizes], set()
    for row in np.flatnonzero(
        n_private < np.minimum(similarity.shortest_prefix(sizes), sizes)
    ):
        doc_hash_idx = hash_idx[ends[row] - sizes[row] : ends[row]]
        fingerprint = details[row]["fingerprint"] = xxh3_128_digest(
            hashes[doc_hash_idx].tobytes()
        )
        if fingerprint not in seen:
            seen.add(fingerprint)
            details[row] |= _build_ordered_set(
                hashes[doc_hash_idx], frequencies[doc_hash_idx], similarity
            )
    details_table = pa.Table.from_pylist(details, _DETAILS_SCHEMA)
    return details_table.add_column(0, "doc_id", batch["doc_id"]).add_column(
        1, "n_shingles", [sizes]
    )


def _build_ordered_set(
    hashes: np.ndarray, frequencies: np.ndarray, similarity: SimilarityConfig
) -> dict:
    """Sort a set by frequency and compute its prefix columns.

    ``hashes`` is already sorted, so a stable sort breaks ties consistently across documents.
    """
    order = np.argsort(frequencies, kind="stable")
    shingles = hashes[order].view(np.int64)
    frequencies = frequencies[order]
    size = len(order)
    n_private = np.count_nonzero(frequencies == 1)
    prefix_length = similarity.shortest_prefix(size)
    return {
        "shingles": shingles,
        "n_private": n_private,
        "matches": choose_required_matches(
            frequencies, prefix_length, similarity.max_matches
        ),
        "lead": shingles[n_private:prefix_length],
        "n_early": size - similarity.least_overlap(size, size) + 1 - n_private,
        "rarity": np.mean(1 / frequencies[:prefix_length]),
    }

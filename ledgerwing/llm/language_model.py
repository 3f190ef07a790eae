"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.functions.names import named
from ledgerwing.llm.arrays import (
    SMALL_SLICE_BYTES,
    flat,
    per_text,
    mix_hashes,
    iter_text_slices,
    small_arrow_batches,
    is_run_start,
)
from ledgerwing.llm.exchange import (
    ANSWERS,
    PACKED,
    ShardingPlan,
    sum_counts_by_key,
    query_shards,
    plan_sharding,
    get_local_keys,
    pack_by_shard,
    build_responses,
    get_shard_ids,
    get_batch_texts,
)
from ledgerwing.llm.expressions import carried, select_with_passthrough
from ledgerwing.llm.log_bloom import (
    build_shard,
    dequantise_levels,
    lookup_levels,
    lookup_shard_levels,
)
from ledgerwing.llm.tiles import iter_groups, apply_per_group
from ledgerwing.llm.unigram import (
    SMOOTHING_COUNT,
    Vocabulary,
    build_vocabulary,
    hash_tokens,
)
from ledgerwing.sources.workspace import checkpoint

SHARD_TEXT_BYTES = 8 << 20
# Broadcast the filter in chunks of this size so that no process holds two copies in memory.
PIECE_BYTES = 16 << 20
# N-grams are larger than their source text, so shuffle them to the shards in this many rounds.
WAVES = 2
# Witten-Bell smoothing weights the lower-order context by the number of distinct continuations.
# The filter does not store that number, so it is estimated with Heaps' law.
FOLLOWERS_SCALE, FOLLOWERS_POWER = 6.0, 0.75


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """N-gram counts up to ``order`` and the vocabulary for the corpus rows matching ``where``."""

    corpus: DataFrame
    where: Column | None
    shards: int
    order: int
    vocabulary: Vocabulary
    stored: DataFrame | None

    @cached_property
    def filter(self) -> DataFrame:
        """The Bloom filter (``shard``, ``cells``), built on first access if training deferred it."""
        if self.stored is not None:
            return self.stored
        return _build_bloom_filter(
            _select_training_texts(self.corpus, self.where), self.order, self.shards
        )


def train_language_model(
    corpus: DataFrame, order: int = 3, where: Column | None = None
) -> LanguageModel:
    """Count the n-grams of each full ``text`` and store them in a Bloom filter sized to fit.

    Rare n-grams are not pruned. A training text therefore matches itself, so compare its score
    only with those of other training texts. Null text is treated as empty, duplicate rows are
    counted each time, and an empty corpus gives a model that assigns every text probability 1.

    To train on a subset of the table being scored, pass the full table and select the subset with
    ``where``. The filter is then built lazily, which halves the n-gram shuffle volume.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, got {order}")
    texts = _select_training_texts(corpus, where)
    n_shards = plan_sharding(texts, SHARD_TEXT_BYTES).shards
    bloom_filter = (
        _build_bloom_filter(texts, order, n_shards) if where is None else None
    )
    return LanguageModel(
        corpus, where, n_shards, order, build_vocabulary(texts), bloom_filter
    )


def _select_training_texts(corpus: DataFrame, where: Column | None) -> DataFrame:
    return (corpus if where is None else corpus.where(where)).select(
        F.col("text").cast("string")
    )


def _build_bloom_filter(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield from pack_by_shard(
                    *_count_ngrams(*hash_tokens(text_slice), order), n_shards
                ).to_batches()

    def build_filter_shard(
        key: tuple[pa.Scalar, ...], packed_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = build_shard(*sum_counts_by_key(packed_counts))
        yield pa.record_batch(
            {"shard": pa.repeat(key[0], 1), "cells": [cells.tobytes()]}
        )

    counts_by_shard = texts.mapInArrow(count_partition_ngrams, PACKED).groupBy("shard")
    with small_arrow_batches(texts.sparkSession):
        return checkpoint(
            counts_by_shard.applyInArrow(build_filter_shard, "shard int, cells binary")
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Add or replace the ``score`` column with the log10 probability of each full text.

    Null or empty text is scored as a single end token; identical texts get identical scores. The
    filter is broadcast if its measured size is at most ``broadcast_bytes``; otherwise the n-grams
    are shuffled to its shards. Scoring the corpus of a model trained with ``where`` needs that
    shuffle anyway, so counting and lookup share it. All three strategies give the same scores.
    """
    if model.stored is None and docs is model.corpus:
        return _score_training_corpus(model)
    shard_sizes = model.filter.select("shard", F.length("cells").alias("size"))
    if (shard_sizes.agg(F.sum("size")).first()[0] or 0) <= broadcast_bytes:
        return _score_by_broadcast(docs, model)
    return _score_by_shuffle(docs, model)


def _iter_filter_chunks(
    model: LanguageModel,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the filter as (cells, shard offsets) chunks; shards outside a chunk are empty in it."""

    def build_chunk(cells_by_shard: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [cells_by_shard.get(shard, b"") for shard in range(model.shards)]
        return (
            np.frombuffer(b"".join(parts), np.uint64),
            np.cumsum([0, *map(len, parts)]) // 8,
        )

    buffered_shards = {}
    for shard, cells in model.filter.toLocalIterator():
        buffered_shards[shard] = cells
        if sum(map(len, buffered_shards.values())) >= PIECE_BYTES:
            yield build_chunk(buffered_shards)
            buffered_shards = {}
    yield build_chunk(buffered_shards)


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    n_shards = model.shards
    order = model.order
    total = model.vocabulary.smoothed_total
    broadcast_chunks = [
        docs.sparkSession.sparkContext.broadcast(chunk)
        for chunk in _iter_filter_chunks(model)
    ]

    def get_levels(hashes: np.ndarray) -> np.ndarray:
        inverse, unique_hashes = pd.factorize(hashes)
        keys = get_shard_ids(unique_hashes, n_shards), get_local_keys(unique_hashes)
        return sum(lookup_levels(*chunk.value, *keys) for chunk in broadcast_chunks)[
            inverse
        ]

    score = per_text(
        lambda texts: _log_probabilities(texts, order, total, get_levels), "double"
    )
    return docs.withColumn("score", score)


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling their n-grams to the filter's shards.

    If the input is larger than the training data, each shard's hash range is split across replicas.
    """
    order = model.order
    total = model.vocabulary.smoothed_total

    def build_requests(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = _count_ngrams(*hash_tokens(get_batch_texts(batch)), order)
        return hashes, np.zeros_like(counts)

    def score_batch(batch: pa.Table, levels: np.ndarray) -> pa.Table:
        request_index = pd.Index(build_requests(batch)[0])

        def get_levels(hashes: np.ndarray) -> np.ndarray:
            return levels[request_index.get_indexer(hashes)]

        parts = iter_text_slices(get_batch_texts(batch), SMALL_SLICE_BYTES)
        scores = [_log_probabilities(part, order, total, get_levels) for part in parts]
        return batch.select(["carried", "text"]).append_column("score", scores)

    def handle_requests(requests: DataFrame) -> DataFrame:
        shard_inputs = requests.drop("counts").unionByName(
            replicated_filter, allowMissingColumns=True
        )
        return apply_per_group(
            shard_inputs,
            "shard",
            _probe_shard,
            ANSWERS.format("tinyint"),
            order=["batch"],
        )

    input_plan = plan_sharding(
        docs.select(F.col("text").cast("string")), SHARD_TEXT_BYTES
    )
    n_replicas = math.ceil(input_plan.shards / model.shards)
    first_replica = F.col("shard") * n_replicas
    replicated_filter = model.filter.withColumn(
        "shard", F.explode(F.sequence(first_replica, first_replica + n_replicas - 1))
    )
    plan = ShardingPlan(input_plan.batches, model.shards * n_replicas, WAVES)
    return _score_with_shard_queries(
        docs, plan, build_requests, handle_requests, score_batch
    )


def _score_training_corpus(model: LanguageModel) -> DataFrame:
    """Score the model's own corpus, building each shard from the counts sent with its requests."""
    n_shards = model.shards
    order = model.order
    total = model.vocabulary.smoothed_total

    def build_requests(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, row_indices = hash_tokens(get_batch_texts(batch))
        return _count_training_ngrams(
            tokens, row_indices, batch["learned"].to_numpy(), order, n_shards
        )

    def score_batch(batch: pa.Table, levels: np.ndarray) -> pa.Table:
        tokens, row_indices = hash_tokens(get_batch_texts(batch))
        is_training = batch["learned"].to_numpy()
        request_index = pd.Index(
            _count_training_ngrams(tokens, row_indices, is_training, order, n_shards)[0]
        )
        token_scores = _score_tokens(
            tokens,
            row_indices,
            order,
            total,
            lambda h: levels[request_index.get_indexer(h)],
        )
        scores = pa.array(np.bincount(row_indices, token_scores, len(batch)))
        return batch.select(["carried", "text"]).append_column("score", scores)

    def handle_requests(requests: DataFrame) -> DataFrame:
        # Stream the requests twice to avoid buffering them while the shard is built.
        duplicated = requests.repartition("shard").withColumn(
            "turn", F.explode(F.lit([0, 1]))
        )
        pruned = duplicated.withColumn(
            "counts", F.when(F.col("turn") == 0, F.col("counts"))
        )
        sorted_requests = pruned.sortWithinPartitions("shard", "turn")
        return sorted_requests.mapInArrow(_build_and_probe, ANSWERS.format("tinyint"))

    docs = model.corpus
    is_training = model.where.eqNullSafe(True).alias("learned")
    batches = plan_sharding(
        docs.select(F.col("text").cast("string")), SHARD_TEXT_BYTES
    ).batches
    return _score_with_shard_queries(
        docs,
        ShardingPlan(batches, n_shards),
        build_requests,
        handle_requests,
        score_batch,
        is_training,
    )


def _score_with_shard_queries(
    docs: DataFrame,
    plan: ShardingPlan,
    build_requests: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    handle_requests: Callable[[DataFrame], DataFrame],
    score_batch: Callable[[pa.Table, np.ndarray], pa.Table],
    *extra_cols: Column,
) -> DataFrame:
    """Add ``score`` using :func:`query_shards`; batches include ``extra_cols`` with the text."""
    passthrough = carried(docs.drop("text").columns)
    rows = docs.select("doc_id", F.col("text").cast("string"), passthrough, *extra_cols)
    schema = StructType([rows.schema["carried"], rows.schema["text"]]).add(
        "score", "double"
    )
    with small_arrow_batches(docs.sparkSession):
        scored = query_shards(
            rows, plan, build_requests, handle_requests, score_batch, schema
        )
    result = select_with_passthrough(
        scored, {"text": F.col("text"), "score": F.col("score")}
    )
    return result.select(*map(named, docs.withColumn("score", F.lit(0)).columns))


def _probe_shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream responses to a shard's requests. The shard's cells, if any, are in the first row."""
    cells = np.zeros(0, np.uint64)
    for batch in parts:
        if batch["cells"][0].is_valid:
            cells = np.frombuffer(batch["cells"][0].as_py(), np.uint64)
            batch = batch[1:]
        yield from _lookup_responses(cells, batch)


def _build_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each shard on the first pass (``turn``) over its requests; probe it on the second."""
    for parts in iter_groups(batches, "shard"):
        passes = iter_groups(parts, "turn")
        cells = build_shard(*sum_counts_by_key(next(passes)))
        for batch in next(passes):
            yield from _lookup_responses(cells, batch)


def _lookup_responses(
    cells: np.ndarray, requests: pa.RecordBatch
) -> list[pa.RecordBatch]:
    return build_responses(
        pa.table(requests), lookup_shard_levels(cells, flat(requests["marks"]))
    ).to_batches()


def _hash_ngrams(
    tokens: np.ndarray, row_indices: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hash of the n-gram ending at each token and a validity mask.

    An n-gram is valid if it lies within a single text. The lowest bit of a hash is set for unigrams
    and cleared for longer n-grams.
    """
    hashes = tokens
    is_valid = np.ones(len(tokens), bool)
    has_previous = ~is_run_start(row_indices)
    yield hashes | np.uint64(1), is_valid
    for _ in range(1, order):
        hashes = np.roll(mix_hashes(hashes), 1) ^ tokens
        is_valid = np.roll(is_valid, 1) & has_previous
        yield hashes & ~np.uint64(1), is_valid


def _count_ngrams(
    tokens: np.ndarray, row_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = [
        hashes[is_valid]
        for hashes, is_valid in _hash_ngrams(tokens, row_indices, order)
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_training_ngrams(
    tokens: np.ndarray,
    row_indices: np.ndarray,
    is_training: np.ndarray,
    order: int,
    n_shards: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of all texts, with counts from the training texts only.

    Results are sorted by shard and then by count, because runs of equal counts compress well.
    """
    hashes, counts = _count_ngrams(tokens, row_indices, order)
    is_held_out = ~is_training[row_indices]
    held_out_hashes, held_out_counts = _count_ngrams(
        tokens[is_held_out], row_indices[is_held_out], order
    )
    counts[np.searchsorted(hashes, held_out_hashes)] -= held_out_counts
    shard_ids = get_shard_ids(hashes, n_shards).astype(np.min_scalar_type(n_shards))
    sort_indices = np.lexsort((np.minimum(counts, 255).astype(np.uint8), shard_ids))
    return hashes[sort_indices], counts[sort_indices]


def _log_probabilities(
    texts: pa.Array,
    order: int,
    total: float,
    get_levels: Callable[[np.ndarray], np.ndarray],
) -> pa.Array:
    tokens, row_indices = hash_tokens(texts)
    token_scores = _score_tokens(tokens, row_indices, order, total, get_levels)
    return pa.array(np.bincount(row_indices, token_scores, len(texts)), pa.float64())


def _score_tokens(
    tokens: np.ndarray,
    row_indices: np.ndarray,
    order: int,
    total: float,
    get_levels: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute each token's log10 probability, interpolating from the lowest order to the highest.

    An n-gram's count is bounded by those of its prefix and suffix (n-1)-grams. This bound skips
    most lookups for unseen n-grams and caps the levels that the filter overestimates.
    """
    ngrams = _hash_ngrams(tokens, row_indices, order)
    levels = get_levels(next(ngrams)[0])
    probabilities = np.minimum((dequantise_levels(levels) + SMOOTHING_COUNT) / total, 1)
    for hashes, is_valid in ngrams:
        context_levels = np.roll(levels, 1) * is_valid
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels)
        levels[candidates] = np.minimum(
            levels[candidates], get_levels(hashes[candidates])
        )
        context_counts = dequantise_levels(context_levels)
        n_continuations = (
            FOLLOWERS_SCALE * np.maximum(context_counts, 1) ** FOLLOWERS_POWER
        )
        probabilities = (
            dequantise_levels(levels) + n_continuations * probabilities
        ) / (context_counts + n_continuations)
    return np.log10(probabilities)

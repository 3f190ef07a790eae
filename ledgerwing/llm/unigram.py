"""Exact corpus word counts and baseline unigram scoring.

Each text is tokenized into words, with A-Z lowercased, followed by one end token. Tokens are
identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import (
    to_list_array,
    hash_words,
    per_text,
    iter_text_slices,
    small_arrow_batches,
)
from ledgerwing.llm.expressions import carried, select_with_passthrough
from ledgerwing.sources.workspace import checkpoint

END = np.uint64(0xA5C152E76B39D40F)
SMOOTHING_COUNT = 0.5


@dataclass(frozen=True)
class Vocabulary:
    """Checkpointed ``counts`` (``token``, ``count``), with the total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        """The total count after additive smoothing, including one out-of-vocabulary bucket."""
        return self.n_tokens + SMOOTHING_COUNT * (self.n_distinct + 1)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order, and the index of the text each belongs to."""
    word_hashes, text_idx = hash_words(texts)
    lengths = np.bincount(text_idx, minlength=len(texts))
    return np.insert(word_hashes, np.cumsum(lengths), END), np.repeat(
        np.arange(len(texts)), lengths + 1
    )


def build_vocabulary(training_docs: DataFrame) -> Vocabulary:
    """Count the tokens in ``text``. Null text is treated as empty; rows are not deduplicated."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                tokens, counts = np.unique(hash_tokens(texts)[0], return_counts=True)
                yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    texts_df = training_docs.select(F.col("text").cast("string"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition_tokens, "token bigint, count bigint"
    )
    with small_arrow_batches(training_docs.sparkSession):
        counts_df = checkpoint(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
    n_tokens, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
    return Vocabulary(counts_df, n_tokens or 0, n_distinct)


def compute_unigram_scores(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
    max_broadcast_tokens: int = 250_000,
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``base_score`` for each row.

    The score is the sum of the tokens' smoothed log10 probabilities. Null or empty text has only
    the end token. Up to ``max_broadcast_tokens`` of the most frequent tokens are broadcast and the
    rest are looked up with a join, which avoids skewed join keys while keeping every count exact.
    """
    frequent_tokens = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(vocabulary, max_broadcast_tokens)
    )

    def score_frequent_tokens(texts: pa.Array) -> pa.Array:
        index, counts = frequent_tokens.value
        tokens, text_idx = hash_tokens(texts)
        positions = index.get_indexer(tokens.view(np.int64))
        found = positions >= 0
        gains = np.log10(counts / SMOOTHING_COUNT + 1)[positions[found]]
        columns = [
            np.bincount(text_idx, minlength=len(texts)),
            np.bincount(text_idx[found], gains, len(texts)).astype(np.float64),
            to_list_array(
                tokens[~found].view(np.int64),
                np.bincount(text_idx[~found], None, len(texts)),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "gain", "others"])

    frequent_scores = per_text(
        score_frequent_tokens, "n_tokens bigint, gain double, others array<bigint>"
    )
    partial_scores_df = docs.select(
        carried(passthrough_cols), frequent_scores.alias("part")
    ).select("carried", "part.*")
    with small_arrow_batches(docs.sparkSession):
        partial_scores_df = checkpoint(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id())
        )
    unmatched_df = partial_scores_df.select("row", F.explode("others").alias("token"))
    rare_scores_df = (
        unmatched_df.join(vocabulary.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") / SMOOTHING_COUNT + 1)).alias("rare_gain"),
        )
    )
    joined_df = (
        partial_scores_df.withColumn("others", F.size("others"))
        .join(rare_scores_df, "row", "left")
        .fillna(0)
    )
    oov_log_prob = float(np.log10(SMOOTHING_COUNT / vocabulary.smoothed_total))
    output_cols = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_tokens") - F.col("others") + F.col("n_rare"),
        "base_score": F.col("n_tokens") * oov_log_prob
        + F.col("gain")
        + F.col("rare_gain"),
    }
    return select_with_passthrough(joined_df, output_cols)


def _collect_frequent_tokens(
    vocabulary: Vocabulary, limit: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect tokens and counts from the top log2 frequency buckets that fit within ``limit``."""
    bit_length = F.length(F.bin("count"))
    bucket_sizes = dict(vocabulary.counts.groupBy(bit_length).count().collect())
    min_bits = next(
        m
        for m in range(1, 66)
        if sum(n for k, n in bucket_sizes.items() if k >= m) <= limit
    )
    table = vocabulary.counts.where(bit_length >= min_bits).toArrow()
    return pd.Index(table["token"].to_numpy()), table["count"].to_numpy()

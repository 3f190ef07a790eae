"""Tests for Bloom filter counts and language model scores against an exact Python reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwing.llm import exchange, jobs, language_model, log_bloom
from ledgerwing.llm.language_model import (
    FOLLOWERS_POWER,
    FOLLOWERS_SCALE,
    score_texts,
    train_language_model,
)
from ledgerwing.llm.unigram import build_vocabulary, compute_unigram_scores
from ledgerwing.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    prose,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples

SENTENCES = [prose(seed, 7) for seed in range(30)]
TRAINING_TEXTS = [
    " ".join(random.Random(n).choices(SENTENCES, k=6)) for n in range(60)
] + EDGE_CASE_TEXTS[:10]


def tokens_of(text: str | None) -> list[str]:
    return [*words_of(text), " end"]


def baseline_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [[counts[token] for token in tokens_of(text)] for text in texts]
    return [
        (
            len(token_counts),
            sum(c > 0 for c in token_counts),
            math.fsum(math.log10((c + 0.5) / total) for c in token_counts),
        )
        for token_counts in counts_per_text
    ]


def exact_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[float]:
    """Score texts with a reference trigram model that uses a dict instead of the Bloom filter."""

    def iter_ngrams(text: str | None):
        tokens = tokens_of(text)
        for end in range(1, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in (1, 2, 3) if n <= end]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram: tuple) -> float:
        count = counts[ngram]
        return 0.75 * 2 ** count.bit_length() - 0.5 if count else 0

    def estimate_probability(ngrams: list[tuple]) -> float:
        estimate = min((get_quantized_count(ngrams[0]) + 0.5) / total, 1)
        for ngram in ngrams[1:]:
            backoff_weight = (
                FOLLOWERS_SCALE
                * max(get_quantized_count(ngram[:-1]), 1) ** FOLLOWERS_POWER
            )
            estimate = (get_quantized_count(ngram) + backoff_weight * estimate) / (
                get_quantized_count(ngram[:-1]) + backoff_weight
            )
        return estimate

    return [
        sum(math.log10(estimate_probability(ngrams)) for ngrams in iter_ngrams(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        add_conflicting_columns(make_indexed_documents(spark, TRAINING_TEXTS), "shard")
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(-(2**31), 2**31, 60_000).astype(np.int32))
    counts = rng.zipf(1.6, len(keys)) * (rng.random(len(keys)) < 0.5)
    cells = log_bloom.build_shard(keys[counts > 0], counts[counts > 0])
    levels = log_bloom.lookup_levels(
        cells, np.array([0, len(cells)]), np.zeros_like(keys), keys
    )
    true_levels = np.array([count.bit_length() for count in counts.tolist()])
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.01


def test_scores_match_reference_within_false_positive_tolerance(spark, model):
    texts = [*TRAINING_TEXTS[:20], prose("new", 400), *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        score_texts(make_indexed_documents(spark, texts), model), "score"
    )
    assert scores == pytest.approx(
        exact_scores(texts, TRAINING_TEXTS), rel=0.01, abs=0.5
    )


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0])
def test_singleton_ngrams_are_stored(spark, broadcast_bytes):
    training_texts = [" ".join(f"word{i}" for i in range(100))]
    texts = [*training_texts, "word7 word8", "word7 word8 word9"]
    model = train_language_model(make_indexed_documents(spark, training_texts))
    scores = collect_by_doc_id(
        score_texts(make_indexed_documents(spark, texts), model, broadcast_bytes),
        "score",
    )
    assert scores == pytest.approx(exact_scores(texts, training_texts), rel=0.01)


def test_shuffle_fallback_matches_broadcast_scoring(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_BYTES", 1000)
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 20_000)
    rows = [
        *enumerate([*TRAINING_TEXTS[:20], *EDGE_CASE_TEXTS]),
        (None, SENTENCES[0]),
        (None, SENTENCES[0]),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score")
    broadcast, shuffled = (score_texts(docs, model, limit) for limit in (10**9, 0))
    assert_same_rows(collect_tuples(shuffled), collect_tuples(broadcast))


def test_single_row_arrow_batches_do_not_change_scores(spark, model, monkeypatch):
    docs = make_indexed_documents(spark, TRAINING_TEXTS)
    expected = collect_by_doc_id(score_texts(docs, model), "score")
    monkeypatch.setattr(exchange, "GATHER_BYTES", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        scores = collect_by_doc_id(
            score_texts(docs, train_language_model(docs), 0), "score"
        )
    assert scores == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("where", ["doc_id % 3 > 0", "true", "false"])
def test_fused_training_and_scoring_matches_separate_passes(spark, where):
    rows = [
        *enumerate([*TRAINING_TEXTS[:20], *EDGE_CASE_TEXTS]),
        (None, SENTENCES[0]),
        (1, TRAINING_TEXTS[1]),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "learned")
    expected = collect_tuples(
        score_texts(docs, train_language_model(docs.filter(where)))
    )
    model = train_language_model(docs, where=F.expr(where))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(collect_tuples(score_texts(docs, model)), expected)
    assert_same_rows(collect_tuples(score_texts(docs.select("*"), model)), expected)


def test_job_avoids_separate_ngram_shuffle(spark, tmp_path, monkeypatch):
    make_indexed_documents(spark, TRAINING_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        language_model, "checkpoint", lambda _: pytest.fail("A second exchange")
    )
    assert len(collect_tuples(jobs.document_likelihoods(spark, str(tmp_path)))) == len(
        TRAINING_TEXTS
    )


def test_shuffling_words_lowers_score(spark, model):
    words = " ".join(SENTENCES[:10]).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original_score, shuffled_score = collect_by_doc_id(
        score_texts(make_indexed_documents(spark, texts), model), "score"
    )
    assert shuffled_score < 1.5 * original_score < 0


@pytest.mark.parametrize("broadcast_tokens", [0, 25, 10_000])
def test_unigram_baseline_is_exact_for_any_broadcast_limit(
    spark, model, broadcast_tokens
):
    texts = [*TRAINING_TEXTS[:5], *EDGE_CASE_TEXTS, *[prose("new")] * 2]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_known"
    )
    scored = compute_unigram_scores(
        docs, model.vocabulary, ["doc_id", "row", "n_known"], broadcast_tokens
    )
    assert_same_rows(
        collect_tuples(scored),
        [
            (None, "row", *baseline)
            for baseline in baseline_scores(texts, TRAINING_TEXTS)
        ],
    )


def test_handles_empty_training_or_scoring_input(spark, model):
    empty_docs = make_indexed_documents(spark, [])
    docs = make_indexed_documents(spark, ["some words", None])
    assert collect_by_doc_id(
        score_texts(docs, train_language_model(empty_docs)), "score"
    ) == [0, 0]
    assert collect_by_doc_id(
        score_texts(docs, train_language_model(empty_docs), -1), "score"
    ) == [0, 0]
    assert collect_tuples(score_texts(empty_docs, model, 0)) == []
    assert collect_by_doc_id(
        compute_unigram_scores(docs, build_vocabulary(empty_docs)), "base_score"
    ) == [0, 0]
    assert (
        collect_tuples(
            compute_unigram_scores(score_texts(empty_docs, model), model.vocabulary)
        )
        == []
    )


def test_job_computes_exact_baseline_and_outperforms_it_on_held_out_texts(
    spark, corpus_dir
):
    texts = dict(
        sorted(
            (d["doc_id"], d["text"]) for d in read_sample_rows(corpus_dir, "documents")
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    n_training_tokens = sum(len(tokens_of(text)) for text in training_texts)
    rows = jobs.document_likelihoods(spark, corpus_dir).collect()
    expected = zip(texts, baseline_scores(list(texts.values()), training_texts))
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (
                doc_id,
                doc_id in held_out_ids,
                n_tokens,
                n_known,
                n_training_tokens,
                score,
            )
            for doc_id, (n_tokens, n_known, score) in expected
        ],
    )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.7
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

"""Tests that fitted sampling rates meet each domain's target token count in expectation."""

import numpy as np
import pytest

from ledgerwing.llm import jobs
from ledgerwing.llm.domains import domain_posteriors, train_domain_classifier
from ledgerwing.llm.mixing import (
    MixtureConfig,
    resample_to_mixture,
    compute_mixture_rates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    prose,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

LANGUAGES = ["en"] * 120 + ["de"] * 40 + ["fr"] * 30 + ["es"] * 10
ROWS = [(n, prose(n, 30 + n % 50, lang), lang) for n, lang in enumerate(LANGUAGES)]
MIXED_LANGUAGE_DOCS = [
    (1000 + n, f"{prose(n, 4, 'en')} {prose(n, 4, 'de')}", None) for n in range(300)
]
WEIGHTS = {"en": 2, "de": 1, "fr": 1}


@pytest.fixture(scope="module")
def classifier(spark):
    training_docs = add_conflicting_columns(
        documents(spark, [*ROWS, *MIXED_LANGUAGE_DOCS, (None, None, "en")]),
        "domain",
        "word",
    )
    return train_domain_classifier(training_docs, "lang", [*WEIGHTS, "absent"])


def expected_tokens(rows, weight_col: str = "rate") -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_posteriors_are_confident_for_monolingual_texts_and_split_for_mixed(
    spark, classifier
):
    classified = domain_posteriors(
        documents(spark, ROWS + MIXED_LANGUAGE_DOCS), classifier
    )
    posteriors = {row.key.doc_id: row.posteriors for row in classified.collect()}
    assert classifier.domains == [
        "en",
        "de",
        "fr",
        None,
    ] and "Python" not in get_physical_plan(classified)
    assert all(
        sum(probabilities) == pytest.approx(1) for probabilities in posteriors.values()
    )
    assert all(
        posteriors[doc_id][[*WEIGHTS, "es"].index(lang)] > 0.99
        for doc_id, _, lang in ROWS
    )
    assert (
        np.mean([max(posteriors[doc_id]) < 0.9 for doc_id, *_ in MIXED_LANGUAGE_DOCS])
        > 0.5
    )


def test_expected_tokens_meet_targets_with_soft_assignments(spark, classifier):
    docs = documents(spark, ROWS + MIXED_LANGUAGE_DOCS)
    rows = compute_mixture_rates(
        docs, classifier, MixtureConfig(WEIGHTS, 8000)
    ).collect()
    assert expected_tokens(rows) == pytest.approx([4000, 2000, 2000, 0], abs=1)
    assert expected_tokens(rows, "copies") == pytest.approx(
        [4000, 2000, 2000, 0], abs=600
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)


def test_unreachable_target_is_capped_at_max_rate(spark, classifier):
    mixture = MixtureConfig({"en": 1, "fr": 1}, total_tokens=10_000, max_rate=2)
    rows = compute_mixture_rates(documents(spark, ROWS), classifier, mixture).collect()
    assert {row.rate for row in rows if row.domain == "fr"} == {2}
    assert expected_tokens(rows)[:2] == pytest.approx([5000, 0], abs=1)


def test_scarcest_domain_limits_mixture_size_without_upsampling(spark, classifier):
    rows = compute_mixture_rates(
        documents(spark, ROWS), classifier, MixtureConfig(WEIGHTS, max_rate=1)
    ).collect()
    french_tokens = sum(row.n_tokens for row in rows if row.domain == "fr")
    assert expected_tokens(rows) == pytest.approx(
        [2 * french_tokens, french_tokens, french_tokens, 0], abs=1
    )
    assert {row.copies for row in rows} == {0, 1}


def test_missing_domain_weight_is_redistributed(spark, classifier):
    rows = compute_mixture_rates(
        documents(spark, ROWS[:160]), classifier, MixtureConfig(WEIGHTS)
    ).collect()
    third_of_tokens = sum(row.n_tokens for row in rows) / 3
    assert expected_tokens(rows) == pytest.approx(
        [2 * third_of_tokens, third_of_tokens, 0, 0], abs=1
    )


def test_sampling_edge_case_and_duplicate_rows_is_independent_of_partitioning(
    spark, classifier
):
    rows = [
        *ROWS,
        *ROWS[150:170],
        *((2000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])),
    ]
    rows.append((None, prose("no id", 40, "fr")))
    docs = add_conflicting_columns(documents(spark, rows), "copies", "rate")
    rates = compute_mixture_rates(docs, classifier, MixtureConfig(WEIGHTS)).collect()
    assert_same_rows(
        [r[:2] for r in rates], [(row[0], len(words_of(row[1]))) for row in rows]
    )
    assert {row.rate for row in rates if not row.n_tokens} == {0}
    resampled = resample_to_mixture(
        docs.repartition(5), classifier, MixtureConfig(WEIGHTS)
    )
    assert resampled.dtypes == docs.dtypes
    expected_ids = [(row.doc_id,) for row in rates for _ in range(row.copies)]
    assert (None,) in expected_ids
    assert_same_rows(collect_tuples(resampled.select("doc_id")), expected_ids)


def test_handles_empty_corpus_or_training_input(spark, classifier):
    empty_docs = make_indexed_documents(spark, [])
    assert (
        collect_tuples(
            resample_to_mixture(empty_docs, classifier, MixtureConfig(WEIGHTS))
        )
        == []
    )
    empty_classifier = train_domain_classifier(empty_docs, "lang", list(WEIGHTS))
    rates = compute_mixture_rates(
        make_indexed_documents(spark, EDGE_CASE_TEXTS[-1:]),
        empty_classifier,
        MixtureConfig(WEIGHTS),
    )
    assert collect_tuples(rates) == [(0, 30_000, None, [1.0], 1.0, 1)]


@pytest.mark.parametrize(
    "weights", [{}, {"en": 0}, {"en": 1, "de": -1}, {"en": float("nan")}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)


def test_job_classifies_unlabelled_documents_and_meets_target_shares(spark, corpus_dir):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(corpus_dir, "documents")
    }
    labelled_ids = {row["doc_id"] for row in read_sample_rows(corpus_dir, "labels")}
    rows = jobs.document_mixture(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    unlabelled_rows = [row for row in rows if row.doc_id not in labelled_ids]
    assert (
        np.mean([row.domain == languages[row.doc_id] for row in unlabelled_rows]) > 0.97
    )
    shares = expected_tokens(rows) / sum(row.n_tokens for row in rows)
    assert shares == pytest.approx(list(jobs.LANGUAGE_WEIGHTS.values()), abs=1e-4)

"""Tests for the additive model's shape functions, interactions and text quality predictions."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerwing.llm import jobs
from ledgerwing.llm.additive_model import BoostingConfig, fit_additive_model
from ledgerwing.llm.expressions import in_fold
from ledgerwing.llm.quality_classifier import score_quality, train_quality_model
from ledgerwing.llm.text_features import build_feature_matrix, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    prose,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_tuples

# Every fourth text is a synthetic low-quality example.
TEXTS = [
    prose(n) if n % 4 else prose(n).upper().replace(" ", "!! ") for n in range(120)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(120)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def held_out_accuracy(label_fn, config: BoostingConfig):
    features = np.random.default_rng(0).uniform(-1, 1, (5000, 4))
    labels = label_fn(features.T).astype(int)
    model = fit_additive_model(features[:4000], labels[:4000], config)
    return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:]), model


def test_main_effect_learns_nonlinear_boundary():
    accuracy, _ = held_out_accuracy(lambda x: abs(x[2]) < 0.4, BoostingConfig(pairs=0))
    assert accuracy > 0.97


def test_learning_xor_requires_pairwise_interaction():
    def signs_differ(x):
        return (x[1] > 0) != (x[3] > 0)

    accuracy, model = held_out_accuracy(signs_differ, BoostingConfig(pairs=1))
    assert (1, 3) in model.tables and accuracy > 0.95
    assert held_out_accuracy(signs_differ, BoostingConfig(pairs=0))[0] < 0.6


def test_features_match_hand_computed_values_regardless_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["other 7#", "Go go go!\nÉ 7#\nÉ 7#", "7# other"])
    )
    actual = {name: values[1] for name, values in features.items()}
    expected = {
        "words": 7,
        "word_length": 13 / 7,
        "symbols_per_word": 2 / 7,
        "upper_share": 1 / 8,
    }
    expected |= {
        "top_word_share": 2 / 7,
        "echoed_word_share": 1 / 7,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert features["echoed_word_share"][2] == 0
    assert np.isfinite(
        build_feature_matrix(pa.array([text or "" for text in EDGE_CASE_TEXTS]))
    ).all()


def test_scores_edge_case_texts_without_shuffle(spark):
    training_docs = add_conflicting_columns(
        make_indexed_documents(spark, TEXTS), "label"
    )
    model = train_quality_model(training_docs, make_labels_df(spark, LABELS))
    docs = add_conflicting_columns(
        make_indexed_documents(spark, [*EDGE_CASE_TEXTS, prose("new"), TEXTS[0]]),
        "score",
    )
    scored = score_quality(docs, model)
    scores = collect_by_doc_id(scored, "score")
    assert scored.columns == docs.columns and "Exchange" not in get_physical_plan(
        scored
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-1] < 0.1 < 0.9 < scores[-2]
    assert collect_tuples(score_quality(make_indexed_documents(spark, []), model)) == []


def test_training_ignores_invalid_and_duplicate_rows(spark):
    clean_model = train_quality_model(
        make_indexed_documents(spark, TEXTS), make_labels_df(spark, LABELS[3:])
    )
    docs = documents(
        spark, [*enumerate(TEXTS), *enumerate(TEXTS[:9]), (None, "x")]
    ).repartition(3)
    noisy_labels = [
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
        (999, 0),
        *LABELS[3:20],
    ]
    noisy_model = train_quality_model(
        docs, make_labels_df(spark, LABELS[3:] + noisy_labels)
    )
    features = build_feature_matrix(pa.array(TEXTS))
    assert (
        noisy_model.probabilities(features).tolist()
        == clean_model.probabilities(features).tolist()
    )


@pytest.mark.parametrize(
    ("limit", "labels", "expected"), [(9, [], 0.5), (2, LABELS[1:4], 0.75)]
)
def test_predicts_smoothed_label_mean_when_a_class_is_missing(
    spark, limit, labels, expected
):
    docs = make_indexed_documents(spark, TEXTS[:5])
    model = train_quality_model(docs, make_labels_df(spark, labels), max_examples=limit)
    assert collect_by_doc_id(score_quality(docs, model), "score") == pytest.approx(
        [expected] * 5
    )


def test_held_out_labels_are_excluded_from_training(spark):
    labels = make_labels_df(spark, LABELS).filter(in_fold(jobs.QUALITY_FOLD))
    model = jobs.fit_quality_model(make_indexed_documents(spark, TEXTS), labels)
    assert labels.count() > 10 and (model.intercept, model.tables) == (0, {})


def test_job_is_accurate_on_held_out_labels(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(corpus_dir, "labels")
    }
    rows = jobs.document_quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_sample_rows(corpus_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

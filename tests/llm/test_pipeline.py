"""Tests that each pipeline stage drops only the intended rows, using synthetic low-quality data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerwing.llm import jobs, joins
from ledgerwing.llm.sentence_pieces import decode_pieces
from ledgerwing.sources.tables import store
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    prose,
)
from tests.support import assert_same_rows, collect_tuples
from tests.test_lost_work import fail_first_task_attempt

LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]
CLEAN_DOCS = [
    (n, prose(n, 90 + n % 60, lang), lang, f"s{n % 7}")
    for n, lang in enumerate(LANGUAGES * 20)
]
UPPERCASE_DOCS = [
    (200 + n, prose(-n).upper().replace(" ", "!! "), "en", "s1") for n in range(40)
]
REPETITIVE_DOCS = [
    (300 + n, f"{prose(n / 7, 40)} and {prose(n / 7, 40)}", "en", "mill")
    for n in range(30)
]
CONTENT_FARM_DOCS = [(400, prose("mill"), "en", "mill")]
DUPLICATE_DOCS = [
    (500 + n, CLEAN_DOCS[n][1] + " more" * (n % 2), *CLEAN_DOCS[n][2:])
    for n in range(20)
]
ROWS = (
    CLEAN_DOCS + UPPERCASE_DOCS + REPETITIVE_DOCS + CONTENT_FARM_DOCS + DUPLICATE_DOCS
)
LABELS = [(doc_id, int(doc_id < 200)) for doc_id in range(100, 230)]


def write_corpus(directory, rows: list[tuple], labels: list[tuple]) -> str:
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    for name, table_rows, schema in [
        ("documents", rows, DOCUMENTS_SCHEMA),
        ("labels", labels, label_schema),
    ]:
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, LABELS)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list[tuple]]:
    """Return each stage's output, with every task that reads its input forced to fail once."""
    docs = jobs.read_table(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(
            stage(spark, fail_first_task_attempt(docs), data_dir), f"{data_dir}/{name}"
        )
        rows_by_stage[name] = collect_tuples(docs)
    return rows_by_stage


def test_filters_drop_targeted_documents_and_keep_clean_ones(results):
    passed = set(results["quality_classifier"])
    assert set(
        CLEAN_DOCS + CONTENT_FARM_DOCS + DUPLICATE_DOCS
    ) <= passed and not passed & set(UPPERCASE_DOCS)
    assert_same_rows(results["quality_rules"], CLEAN_DOCS + DUPLICATE_DOCS)
    assert_same_rows(results["near_duplicates"], CLEAN_DOCS)


def test_mixing_downsamples_dominant_language_without_duplicates(results):
    resampled = results["mixing"]
    assert len(set(resampled)) == len(resampled) and set(resampled) < set(CLEAN_DOCS)
    assert 0.4 < sum(lang == "en" for _, _, lang, _ in resampled) / len(resampled) < 0.6


def test_full_run_produces_same_token_ids_without_broadcast_joins(
    spark, data_dir, results, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    encoded = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(collect_tuples(encoded), results["sentence_pieces"])
    decoded = decode_pieces(encoded, jobs.PIECE_MODEL).select("doc_id", "text")
    assert_same_rows(collect_tuples(decoded), [row[:2] for row in results["mixing"]])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_subset_of_edge_case_input(spark, data_dir, stage):
    edge_case_rows = [(900 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, prose("no id"))
    ]
    docs = add_conflicting_columns(
        documents(spark, ROWS + CLEAN_DOCS[:5] + edge_case_rows),
        "score",
        "kept",
        "copies",
        "label",
    )
    filtered = stage(spark, docs, data_dir)
    assert filtered.dtypes == docs.dtypes and set() < set(
        collect_tuples(filtered)
    ) < set(collect_tuples(docs))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )

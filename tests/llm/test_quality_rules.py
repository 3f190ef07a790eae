"""Tests for text metrics against a Python reference and host filtering by smoothed failure rate."""

import re
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerwing.llm import jobs, joins
from ledgerwing.llm.expressions import text_or_empty
from ledgerwing.llm.quality_rules import (
    apply_quality_rules,
    drop_rule_failures,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    prose,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_reference_sql,
    collect_tuples,
)

fragments = st.sampled_from(
    ["a b c ", "a ", "A ", "d e\n", "\n", " \n", "\r", "#", "🎁<", " "]
)


def measures_of(text: str | None) -> tuple:
    words = words_of(text, False)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def make_host_documents(**counts_by_host: tuple[int, int]) -> list[tuple]:
    """Build document rows from each host's (passing, failing) document counts."""
    texts = []
    for host, (num_passing, num_failing) in counts_by_host.items():
        texts += [(prose(0), host)] * num_passing + [("", host)] * num_failing
    return [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(texts)]


@settings(max_examples=5)
@given(
    st.lists(st.lists(fragments, max_size=30).map("".join), min_size=60, max_size=80)
)
@example([*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "a b c d e x a b c d e"])
def test_text_metrics_match_python_reference(spark, texts):
    with_metrics = make_indexed_documents(spark, texts).withColumn(
        "measures", compute_text_metrics(text_or_empty())
    )
    assert "Python" not in get_physical_plan(with_metrics)
    actual = [
        tuple(metrics.values())
        for metrics in collect_by_doc_id(with_metrics, "measures")
    ]
    assert actual == list(map(measures_of, texts))


def test_values_exactly_at_threshold_pass(spark):
    def make_text(num_words: int) -> str:
        return " ".join(f"w{i}" for i in range(num_words))

    cases = {
        make_text(10): (False, True),
        make_text(9): (True, False),
        f"a b c d e {make_text(40)} a b c d e": (False, True),
        f"a b c d e {make_text(39)} a b c d e": (True, False),
        make_text(10) + "#" * 5: (False, True),
        make_text(10) + "#" * 6: (False, False),
        make_text(10) + "\nx" * 3: (False, True),
        make_text(10) + "\nx" * 4: (False, False),
        None: (True, False),
    }
    rule_results = apply_quality_rules(
        make_indexed_documents(spark, list(cases)), keep=["text"]
    )
    assert {
        row.text: (row.base_failed, row.kept) for row in rule_results.collect()
    } == cases


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_drops_high_failure_rate_host_unless_sample_is_small(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = make_host_documents(
        spam=(20, 60), unlucky=(1, 2), **{f"fine{n}": (19, 1) for n in range(20)}
    )
    rule_results = apply_quality_rules(
        documents(spark, [*rows, (None, prose(1))]), keep=["source"]
    )
    passing_by_host = {
        row.source: row for row in rule_results.filter("NOT failed").collect()
    }
    assert {host for host, row in passing_by_host.items() if not row.kept} == {"spam"}
    assert (
        0.05
        < passing_by_host["fine0"].host_failure_rate
        < passing_by_host["unlucky"].host_failure_rate
        < 0.5
    )
    assert (
        0.7 < passing_by_host["spam"].host_failure_rate < 0.75
        and passing_by_host[None].host_failure_rate is None
    )


def test_hosts_can_be_parsed_from_urls(spark):
    rows = make_host_documents(
        **{
            "http://bad.example/a": (1, 0),
            "http://bad.example/b": (0, 9),
            "? ?": (1, 0),
        }
    )
    filtered = drop_rule_failures(
        documents(spark, rows), "try_parse_url(source, 'HOST')"
    )
    assert collect_tuples(filtered.select("source")) == [("? ?",)]


def test_filtering_preserves_duplicates_and_schema(spark):
    docs = add_conflicting_columns(
        documents(spark, make_host_documents(only=(3, 1)) * 2),
        "kept",
        "failed",
        "n_words",
    )
    filtered = drop_rule_failures(docs)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        collect_tuples(filtered), collect_tuples(docs.filter("text != ''"))
    )
    rule_results = apply_quality_rules(docs, keep=docs.columns)
    assert (
        sorted(row.kept for row in rule_results.collect()) == [False] * 2 + [True] * 6
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(apply_quality_rules(make_indexed_documents(spark, []))) == []


def test_job_matches_reference_sql(spark, corpus_dir):
    job = jobs.document_rule_verdicts
    assert_matches_sql(job(spark, corpus_dir), get_reference_sql(job), corpus_dir)

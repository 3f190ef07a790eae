"""Tests that token counts match the ``tokenizers`` library."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwing.llm import jobs, segments
from ledgerwing.llm.segments import BoundedCache, read_tokenizer_file
from ledgerwing.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_tuples

TOKENIZER_FILES = "word_bpe_49k.json", "byte_bpe_50k.json"
fragments = st.sampled_from(
    [" ", "  ", "\n", "\t", " ", "'s", "'", "aa", "Σ", "́", "1", "!", "<|endoftext|>"]
)


@cache
def both_tokenizers(name: str) -> tuple[TokenCounter, Tokenizer]:
    tokenizer_json = read_tokenizer_file(name).decode()
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    reference_tokenizer = both_tokenizers(name)[1]
    return [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150)
@given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join)))
def test_counts_match_reference_tokenizer(name, texts):
    counts = both_tokenizers(name)[0](pa.array(texts, pa.string()))
    assert counts.to_pylist() == reference_token_counts(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_edge_case_texts_without_truncation_or_shuffle(spark, name):
    docs = add_conflicting_columns(
        make_indexed_documents(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    with_counts = count_tokens(docs, name)
    assert with_counts.columns == docs.columns and "Exchange" not in get_physical_plan(
        with_counts
    )
    assert collect_by_doc_id(with_counts, "n_tokens") == reference_token_counts(
        name, EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("rows", [[], [(None, "a b")] * 2])
def test_returns_one_row_per_input_row(spark, rows):
    with_counts = count_tokens(documents(spark, rows), TOKENIZER_FILES[0]).select(
        "doc_id", "n_tokens"
    )
    assert collect_tuples(with_counts) == [(None, 2)] * len(rows)


def test_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges(["a"], {}) == 0


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer_file(TOKENIZER_FILES[0]))
    config["model"]["ignore_merges"] = True
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    with pytest.raises(ValueError, match="Prepend.*ignore_merges"):
        TokenCounter(json.dumps(config))


def test_cache_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 2000)
    length_cache = BoundedCache(len)
    assert [length_cache["x" * size] for size in range(200)] == list(range(200))
    assert len(length_cache) < 20


def test_job_reports_bytes_tokens_and_overflow(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    counts = reference_token_counts(TOKENIZER_FILES[0], [doc["text"] for doc in docs])
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 2048)
        for d, n in zip(docs, counts)
    ]
    assert sorted(
        collect_tuples(jobs.document_token_counts(spark, sample_dir))
    ) == sorted(expected)

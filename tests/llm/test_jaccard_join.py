"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerwing.llm import exchange, jobs
from ledgerwing.llm import jaccard_join as join
from ledgerwing.llm.prefixes import SimilarityConfig, choose_required_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    make_indexed_documents,
    prose,
    reference_connected_components,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    collect_tuples,
)


def shingles_of(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], int]:
    exact_threshold = Fraction(str(threshold))
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and len(a & b) >= exact_threshold * (len(a) + len(b) - len(a & b))
    }


def make_near_duplicates(seed: int) -> list[str]:
    """Generate texts by chaining small edits, so many pairs fall on either side of a threshold."""
    rng, texts = random.Random(seed), []
    shared_passage = words_of(prose("shared", 60))
    for length, num_variants in [
        (1, 4),
        (4, 8),
        (12, 15),
        (30, 25),
        (70, 40),
        (150, 90),
    ]:
        cluster = [words_of(prose(length, length)) + shared_passage * (length == 12)]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster[: rng.choice([1, 100])]))
            for _ in range(rng.randrange(3)):
                position = rng.choice([len(variant), rng.randrange(len(variant) + 1)])
                inserted = [f"w{rng.randrange(9)}"] * rng.randrange(2)
                variant[position : position + rng.randrange(2)] = inserted
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.fixture
def small_parts(monkeypatch):
    """Force many small batches and tiles to simulate a large corpus."""
    monkeypatch.setattr(exchange, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(join, "BLOCK_SETS", 6)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8)]
)
def test_groups_match_brute_force(spark, small_parts, similarity):
    texts = (
        make_near_duplicates(similarity.width)
        + EDGE_CASE_TEXTS
        + [EDGE_CASE_TEXTS[-1] + " more"]
    )
    shingle_sets = [shingles_of(text, similarity.width) for text in texts]
    components = reference_connected_components(
        range(len(shingle_sets)),
        brute_force_similar_pairs(shingle_sets, similarity.threshold),
    )
    docs = add_conflicting_columns(
        make_indexed_documents(spark, texts), "component_id", "n_shingles"
    )
    expected = [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert sorted(collect_tuples(join.jaccard_groups(docs, similarity))) == expected


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(1, 0.5),
        SimilarityConfig(2, 0.75, 1),
        SimilarityConfig(4, 1),
    ],
)
def test_join_finds_all_similar_pairs_of_distinct_sets(spark, small_parts, similarity):
    texts = make_near_duplicates(7) + EDGE_CASE_TEXTS[:8]
    shingle_sets = [shingles_of(text, similarity.width) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    edges, members = join.jaccard_join(make_indexed_documents(spark, texts), similarity)
    assert sorted(collect_tuples(members)) == [
        (i, len(shingles), representatives[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    assert sorted(collect_tuples(edges)) == [
        (i, j, overlap, overlap / len(shingle_sets[i] | shingle_sets[j]))
        for (i, j), overlap in brute_force_similar_pairs(
            shingle_sets, similarity.threshold
        ).items()
        if (representatives[i], representatives[j]) == (i, j)
    ]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(num_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    docs = make_indexed_documents(
        spark,
        [
            make_text(12, "a"),
            make_text(11, "A"),
            make_text(11, "b"),
            make_text(10, "b"),
        ],
    )
    groups = join.jaccard_groups(docs, SimilarityConfig(3, 0.9))
    assert sorted(collect_tuples(groups)) == [
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = words_of(prose("mass", 200))
    tile_sizes = []
    original_compare = join._compared

    def record_tile_sizes(sets, tiles, *args, **kwargs):
        tile_sizes.extend(
            size for _, size in collect_tuples(tiles.groupBy("tile").count())
        )
        return original_compare(sets, tiles, *args, **kwargs)

    monkeypatch.setattr(join, "_compared", record_tile_sizes)
    texts = [
        " ".join([*base_words[: n % 200], f"e{n}", *base_words[n % 200 :]])
        for n in range(3000)
    ]
    groups = join.jaccard_groups(make_indexed_documents(spark, texts))
    assert collect_tuples(groups.groupBy("component_id").count()) == [(0, 3000)]
    assert max(tile_sizes) < 2 * join.BLOCK_SETS and sum(tile_sizes) < 3 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    a, b, c = prose("a"), prose("b"), prose("c")
    rows = [(5, a), (5, a), (6, a + " more"), (7, b), (7, c), (8, c)]
    rows += [(None, a), (9, None), (10, "")]
    docs = add_conflicting_columns(documents(spark, rows), "component_id")
    deduplicated = join.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(5, a), (7, min(b, c)), (None, a), (9, None), (10, "")]
    assert_same_rows(collect_tuples(deduplicated.select("doc_id", "text")), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(join.jaccard_groups(make_indexed_documents(spark, []))) == []


def test_prefix_is_extended_while_shingles_are_rare():
    rare, frequent = [1] * 8 + [2] * 6, [5000] * 86
    assert (
        choose_required_matches(np.array(rare + frequent), shortest=11, max_matches=8)
        == 4
    )
    assert (
        choose_required_matches(
            np.array(rare[:11] + frequent), shortest=11, max_matches=8
        )
        == 1
    )
    assert choose_required_matches(np.array([2]), shortest=1, max_matches=8) == 1


@pytest.mark.parametrize("arguments", [(0, 0.8), (5, 0), (5, 1.1), (5, 0.8, 0)])
def test_rejects_invalid_similarity_config(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(*arguments)


def test_job_matches_reference_sql(spark, corpus_dir):
    job = jobs.document_jaccard_groups
    assert_matches_sql(job(spark, corpus_dir), get_reference_sql(job), corpus_dir)

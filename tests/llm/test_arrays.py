"""Test that slicing and hashing are independent of batch size and Arrow string type."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from xxhash import xxh3_64_intdigest

from ledgerwing.llm import arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_indexed_documents,
    prose,
    words_of,
)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_word_hashes_map_to_source_rows_across_slices(kind):
    texts = [*map(prose, range(20)), *EDGE_CASE_TEXTS, *map(prose, range(20))]
    actual = []
    slices = list(arrays.iter_text_slices(pa.array(texts, kind), 1500))
    for text_slice in slices:
        hashes, row_indices = arrays.hash_words(text_slice)
        actual += [
            hashes[row_indices == row].tolist() for row in range(len(text_slice))
        ]
    assert len(slices) > 10
    assert actual == [
        [xxh3_64_intdigest(w.encode()) for w in words_of(text)] for text in texts
    ]


@pytest.mark.parametrize("apply", [arrays.per_text, arrays.per_text_streamed])
def test_preserves_row_alignment_across_slices(spark, apply):
    sizes = [size for i in range(5) for size in (3_000_000 + i, i)]
    docs_df = make_indexed_documents(
        spark, ["x" * size or None for size in sizes]
    ).coalesce(1)
    result_df = docs_df.withColumn(
        "size", apply(lambda texts: pc.utf8_length(texts), "int")
    )
    assert collect_by_doc_id(result_df, "size") == sizes

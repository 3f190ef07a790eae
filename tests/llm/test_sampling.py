"""Tests that bounded sampling is independent of partitioning and pre-filtering."""

import pytest

from ledgerwing.llm.sampling import bounded_sample, uniform
from tests.support import collect_tuples


@pytest.mark.parametrize("size", [0, 7, 20_000])
def test_sample_selects_rows_with_lowest_uniform_values(spark, size):
    expected = spark.range(size).orderBy(uniform("id")).limit(50)
    assert collect_tuples(
        bounded_sample(spark.range(0, size, 1, 9), "id", 50)
    ) == collect_tuples(expected)

"""Random samples and splits follow the expected distributions; key-based splits are stable."""

import math
from collections import Counter

import pytest

from ledgerwing.operators import sampling
from ledgerwing.plans import samples
from tests import awkward
from tests.support import assert_same_rows, collect_tuples, write_tables

HUB_ROW = ("Hub", None, None, "desk/2010-summary")
UNIQUE_ROWS = [
    (f"Isle {number % 4}", "Hub", number, "desk/2010-summary") for number in range(8000)
]
FLIGHTS = UNIQUE_ROWS + [HUB_ROW] * 4000


@pytest.fixture(scope="module")
def flights_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("flights"), files=3, flight_summary=FLIGHTS
    )


def assert_sample_fraction_per_destination(
    sampled_rows: list[tuple], fraction: float
) -> None:
    sample_counts = Counter(row[0] for row in sampled_rows)
    for destination, total in Counter(row[0] for row in FLIGHTS).items():
        assert abs(sample_counts[destination] - fraction * total) <= 3 * math.sqrt(
            total
        )


def test_sample_is_reproducible_subset_with_duplicates_sampled_independently(
    spark, flights_dir
):
    sampled_rows = collect_tuples(samples.flight_sample(spark, flights_dir))
    assert Counter(sampled_rows) <= Counter(FLIGHTS)
    assert_sample_fraction_per_destination(sampled_rows, 0.5)
    assert sampled_rows == collect_tuples(samples.flight_sample(spark, flights_dir))
    assert sampled_rows != collect_tuples(
        samples.flight_sample(spark, flights_dir, seed=6)
    )


def test_sample_with_replacement_repeats_rows_at_poisson_rate(spark, flights_dir):
    sampled_rows = collect_tuples(
        samples.flight_sample_with_replacement(spark, flights_dir)
    )
    assert set(sampled_rows) <= set(FLIGHTS)
    assert_sample_fraction_per_destination(sampled_rows, 0.5)
    num_repeated = sum(
        count > 1 for row, count in Counter(sampled_rows).items() if row != HUB_ROW
    )
    expected = (1 - 1.5 * math.exp(-0.5)) * len(UNIQUE_ROWS)
    assert abs(num_repeated - expected) <= 4 * math.sqrt(expected)


def test_random_split_assigns_each_row_to_exactly_one_view(spark, flights_dir):
    labelled_rows = collect_tuples(samples.flight_random_split(spark, flights_dir))
    splits = [
        [row[:-1] for row in labelled_rows if row[-1] == split_no]
        for split_no in (0, 1)
    ]
    assert_same_rows(splits[0] + splits[1], FLIGHTS)
    assert_sample_fraction_per_destination(splits[0], 0.25)
    for split_no, rows in enumerate(splits):
        assert_same_rows(collect_tuples(spark.table(f"flight_split_{split_no}")), rows)


def test_filtering_split_view_does_not_resample(spark, flights_dir):
    labelled_rows = collect_tuples(samples.flight_random_split(spark, flights_dir))
    filtered_df = spark.sql(
        "SELECT flight_count FROM flight_split_0 WHERE flight_count > 6000"
    )
    expected = [
        (row[2],) for row in labelled_rows if row[-1] == 0 and (row[2] or 0) > 6000
    ]
    assert_same_rows(collect_tuples(filtered_df), expected)


def test_key_split_is_independent_of_partitioning_and_other_rows(spark, tmp_path):
    lines = [awkward.line(str(number % 600), quantity=number) for number in range(1200)]

    def get_split_assignments(
        subdir: str, rows: list[tuple], num_files: int
    ) -> set[tuple]:
        data_dir = write_tables(tmp_path / subdir, num_files, invoice_lines=rows)
        labelled_df = samples.invoice_key_split(spark, data_dir, weights=[1, 0, 2])
        return set(collect_tuples(labelled_df.select("invoice_no", "split_no")))

    all_assignments = get_split_assignments("whole", lines, 1)
    assert len(all_assignments) == 600 and {
        split_no for _, split_no in all_assignments
    } == {0, 2}
    assert get_split_assignments("part", lines[:-300:-1], 7) <= all_assignments


@pytest.mark.parametrize("weights", [[], [0, 0], [-1, 2]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        sampling.assign_random_splits(spark.range(1), weights, seed=1)

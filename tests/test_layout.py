"""Tests for partitioning, row IDs, sorting and previews."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerwing.functions.names import parse_sort_keys
from ledgerwing.operators import layout, ordering
from ledgerwing.plans import flights, invoice_files, layouts, spend
from ledgerwing.session import settings
from ledgerwing.sources.divided_table import DividedTable
from ledgerwing.sources.tables import FLIGHT_SUMMARY, INVOICE_LINES, create_dataframe
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_tuples,
    read_table_rows,
    write_tables,
)

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def collect_partitions(df) -> list[list]:
    return df.rdd.glom().collect()


def assert_partition_layout(df, sample_dir: str, num_partitions: int) -> list[list]:
    """Assert all flight rows are in ``num_partitions`` non-empty partitions with matching IDs."""
    partitions = collect_partitions(df)
    partition_ids = [{row.partition_id for row in rows} for rows in partitions]
    assert partition_ids == [{n} for n in range(num_partitions)]
    actual = [row[:4] for rows in partitions for row in rows]
    assert_same_rows(actual, read_table_rows(sample_dir, "flight_summary"))
    return partitions


def test_even_partitions_differ_by_at_most_one_row(spark, sample_dir):
    partitions = assert_partition_layout(
        layouts.flights_even_partitions(spark, sample_dir), sample_dir, 5
    )
    assert max(map(len, partitions)) - min(map(len, partitions)) <= 1


def test_each_destination_maps_to_one_partition(spark, sample_dir):
    result_df = layouts.flights_destination_partitions(spark, sample_dir)
    destination_sets = [
        {row[0] for row in rows}
        for rows in assert_partition_layout(result_df, sample_dir, 5)
    ]
    assert sum(map(len, destination_sets)) == len(set().union(*destination_sets))


def test_merging_does_not_split_source_partitions(spark, sample_dir):
    merged_df = layouts.flights_merged_partitions(spark, sample_dir)
    partitions = assert_partition_layout(merged_df, sample_dir, 2)
    source_ids = [{row.first_partition_id for row in rows} for rows in partitions]
    assert sorted([*source_ids[0], *source_ids[1]]) == [0, 1, 2, 3, 4]
    source_df = layouts.flights_destination_partitions(spark, sample_dir)
    assert_same_rows(
        [row[:5] for rows in partitions for row in rows], collect_tuples(source_df)
    )


def test_balanced_repartition_splits_skewed_key(spark):
    df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 500)")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        balanced_rows = layout.repartition_by_key_balanced(df, "key").collect()
    assert len(balanced_rows) == 90_000
    assert max(Counter(row.partition_id for row in balanced_rows).values()) < 15_000


def test_range_partitions_are_balanced_and_ordered_by_key(spark):
    df = spark.range(0, 90_000, 1, 7).withColumn(
        "key", F.expr("if(id % 3 = 0, 9, id % 500)")
    )
    partitioned_df = layout.in_key_ranges(
        df, "key", 12, layout.count_rows_by_key(df, "key")
    )
    keys = [
        sorted(row.key for row in part) for part in collect_partitions(partitioned_df)
    ]
    assert partitioned_df.columns == df.columns
    assert [key for part in keys for key in part] == sorted(
        row.key for row in df.collect()
    )
    assert len(keys) == 12 and max(map(len, keys)) < 1.1 * 90_000 / 12


def test_range_partitioning_keeps_keys_missing_from_counts(spark):
    key_counts = layout.count_rows_by_key(spark.range(10), "id")
    partitioned_df = layout.in_key_ranges(spark.range(20), "id", 3, key_counts)
    assert sorted(row.id for row in partitioned_df.collect()) == list(range(20))


def test_destinations_are_not_split_when_spark_chooses_partition_count(
    spark, sample_dir
):
    with settings(spark, MANY_PARTITIONS):
        result_df = layouts.flights_destination_partitions(
            spark, sample_dir, partitions=None
        )
        destination_sets = [
            {row[0] for row in rows}
            for rows in assert_partition_layout(result_df, sample_dir, 12)
        ]
    assert sum(map(len, destination_sets)) == len(set().union(*destination_sets))


def test_balanced_partitions_are_even_and_share_destinations_only_at_boundaries(
    spark, sample_dir
):
    result_df = layouts.flights_balanced_partitions(spark, sample_dir, partitions=10)
    partitions = assert_partition_layout(result_df, sample_dir, 10)
    destination_sets = [{row[0] for row in rows} for rows in partitions]
    assert (
        0 < sum(map(len, destination_sets)) - len(set().union(*destination_sets)) < 10
    )
    assert max(map(len, partitions)) < 1.5 * min(map(len, partitions))


@pytest.mark.parametrize(("gather", "files"), [(True, range(2, 6)), (False, [8])])
def test_export_repartitions_by_day_unless_disabled(spark, tmp_path, gather, files):
    lines = [
        awkward.line(file_date=f"2011-07-0{day}") for day in (1, 2) for _ in range(40)
    ]
    data_dir = write_tables(tmp_path, 4, invoice_lines=lines)
    target = tmp_path / "by-day"
    exported_df = invoice_files.invoice_daily_csv_export(
        spark, data_dir, str(target), gather
    )
    assert_same_rows(collect_tuples(exported_df), lines)
    assert len(list(target.rglob("*.csv"))) in files


def test_destinations_are_stored_separately_and_readable_by_key(spark, tmp_path):
    names = [
        None,
        "",
        "none",
        "hub",
        "Hub ",
        "a/b=%20:*",
        "\u00e9",
        "e\u0301",
        "long" * 200,
    ]
    rows = [(name, None, None, "f") for name in names] + [("Hub", "Isle", 2, "f")] * 400
    data_dir = write_tables(tmp_path, flight_summary=rows)
    target = str(tmp_path / "stored")
    report_df = layouts.flights_destination_store(spark, data_dir, target)
    report = {row[0]: row[1:] for row in collect_tuples(report_df)}
    table = DividedTable(spark, target, FLIGHT_SUMMARY.schema)
    hub_file_count = len(table.read_key("Hub").inputFiles())
    assert hub_file_count > 1
    assert report == dict.fromkeys(names, (1, 0, None, 1)) | {
        "Hub": (400, 1, 800, hub_file_count)
    }
    for name in [*names, "Hub", "absent"]:
        assert collect_tuples(table.read_key(name)) == [
            row for row in rows if row[0] == name
        ]


def test_customer_partition_profile_matches_actual_partitions(spark, sample_dir):
    partitioned_df = layout.repartition_by_key(
        INVOICE_LINES.read(spark, sample_dir), "customer_id", 7
    )
    key_counts = [
        Counter(row.customer_id for row in rows)
        for rows in collect_partitions(partitioned_df)
    ]
    expected = [
        (index, counts.total(), len(counts), max(counts.values()))
        for index, counts in enumerate(key_counts)
        if counts
    ]
    assert_same_rows(
        collect_tuples(layouts.customer_partition_profile(spark, sample_dir, 7)),
        expected,
    )


def test_scan_partitions_and_row_ids_cover_multi_file_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, files=3, invoice_lines=awkward.INVOICE_LINES)
    partition_sizes = list(
        map(len, collect_partitions(INVOICE_LINES.read(spark, data_dir)))
    )
    assert len(partition_sizes) > 1
    assert_same_rows(
        collect_tuples(layouts.invoice_scan_partitions(spark, data_dir)),
        enumerate(partition_sizes),
    )
    rows_with_ids = collect_tuples(layouts.line_row_ids(spark, data_dir))
    assert len({row[0] for row in rows_with_ids if row[0] >= 0}) == len(rows_with_ids)
    assert_same_rows([row[1:] for row in rows_with_ids], awkward.INVOICE_LINES)


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("n", [None, 1, 2]),
        ("N DESC", [2, 1, None]),
        ("n nulls last", [1, 2, None]),
        (" n desc nulls first ", [None, 2, 1]),
        ("`a, b` desc, n asc", [2, None, 1]),
    ],
)
def test_preview_applies_sort_order_string(spark, order, expected):
    df = create_dataframe(
        spark, [(1, "x"), (None, "x"), (2, "y")], "n int, `a, b` string"
    )
    assert [row.n for row in ordering.preview(df, 3, order).collect()] == expected


@pytest.mark.parametrize("order", ["", "n descending", "n desc,", "n + 1"])
def test_parse_sort_keys_rejects_malformed_order(spark, order):
    with pytest.raises(ValueError, match="Expected 'column"):
        parse_sort_keys(order)


def test_sort_assigns_global_row_numbers_and_splits_ties_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 10).selectExpr(
        "if(id % 3 = 0, 5, hash(id) % 1000) AS value"
    )
    with settings(spark, MANY_PARTITIONS):
        partitions = collect_partitions(
            ordering.sort_with_row_numbers(df, "value desc")
        )
    expected = sorted((row.value for row in df.collect()), reverse=True)
    assert [tuple(row) for part in partitions for row in part] == list(
        enumerate(expected, 1)
    )
    assert max(map(len, partitions)) < 5_000


def test_sorted_jobs_return_rows_in_order(spark, sample_dir, awkward_dir):
    with settings(spark, MANY_PARTITIONS):
        row_numbers = [
            row.row_place for row in flights.flights_sorted(spark, sample_dir).collect()
        ]
        daily_rows = spend.invoice_csv_daily_spend(spark, awkward_dir).collect()
    totals = [row.total_cost for row in daily_rows]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    non_null_totals = sorted(
        (total for total in totals if total is not None), reverse=True
    )
    assert None in totals and totals[: len(non_null_totals)] == non_null_totals


def test_preview_limits_rows_without_modifying_them(spark, sample_dir, empty_dir):
    rows = collect_tuples(flights.flight_preview(spark, sample_dir))
    assert len(rows) == 10 and Counter(rows) <= Counter(
        read_table_rows(sample_dir, "flight_summary")
    )
    assert flights.flight_preview(spark, empty_dir).isEmpty()

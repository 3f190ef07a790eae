"""Task count, not task size, grows with row count, and shuffled and stored data stay compact."""

import gzip
import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerwing.operators import layout, quality
from ledgerwing.plans import cleaning, invoice_files, layouts, messages
from ledgerwing.session import settings
from ledgerwing.sources import tables
from ledgerwing.sources.daily_csv import read_daily_csv, write_daily_csv
from ledgerwing.sources.divided_table import DividedTable
from tests import awkward
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    write_tables,
)

LINES = [awkward.line(invoice_no=str(number)) for number in range(1200)]


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    """Write enough invoice lines for twelve tasks, in a session with four shuffle partitions."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100, raising=False)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield write_tables(tmp_path, invoice_lines=LINES)


def max_file_row_count(df) -> int:
    return max(
        row_count for _, row_count in df.groupBy(F.input_file_name()).count().collect()
    )


def shuffle_bytes_written(df) -> int:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan_node = df.select("*")._jdf.queryExecution().executedPlan()
        plan_node.execute().count()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    return plan_node.metrics().apply("shuffleBytesWritten").value()


def test_export_sorts_bounded_rows_per_task(spark, data_dir):
    exported_df = invoice_files.invoice_daily_csv_export(spark, data_dir)
    assert_same_rows(collect_tuples(exported_df), LINES)
    assert max_file_row_count(exported_df) <= 150
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_export_scans_input_once_to_count_and_once_to_write(spark, data_dir, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)
    output_dir = str(tmp_path / "by-day")

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    lines_df = tables.INVOICE_LINES.read(spark, data_dir)
    write_daily_csv(
        lines_df.mapInArrow(count_rows, lines_df.schema), output_dir, "file_date"
    )
    assert rows_scanned.value == 2 * len(LINES)
    assert_same_rows(
        collect_tuples(read_daily_csv(spark, output_dir, lines_df.schema)), LINES
    )


def test_export_preserves_and_distributes_duplicates_with_null_dates(
    spark, data_dir, tmp_path
):
    null_date_row = (*awkward.line()[:7], None)
    date_only_row = (*[None] * 7, date(2011, 6, 21))
    rows = [null_date_row] * 700 + [date_only_row] * 300 + LINES[:200]
    input_dir = write_tables(tmp_path / "parts", 3, invoice_lines=rows)
    exported_df = invoice_files.invoice_daily_csv_export(spark, input_dir)
    assert_same_rows(collect_tuples(exported_df), rows)
    assert max_file_row_count(exported_df) <= 150


def test_fixed_partition_count_layout_sorts_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(layouts.flights_merged_partitions(spark, awkward_dir))
    assert re.findall("Coalesce|Exchange|Sort", plan) == [
        "Coalesce",
        "Exchange",
        "Sort",
    ]


def test_documents_are_stored_in_bounded_gzipped_files(spark, data_dir, tmp_path):
    stored_df = messages.invoice_json_documents(spark, data_dir, str(tmp_path / "json"))
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "json").glob("part-*")
    ]
    invoice_numbers = [
        json.loads(line)["invoice_no"]
        for content in file_contents
        for line in content.splitlines()
    ]
    assert sorted(invoice_numbers) == sorted(line[0] for line in LINES)
    assert max_file_row_count(stored_df) <= 150


def test_cleaning_groups_bounded_rows_per_task(spark, data_dir):
    cleaned_df = cleaning.invoice_cleaning(spark, data_dir)
    assert cleaned_df.count() == len(LINES) and max_file_row_count(cleaned_df) <= 150


def test_quality_report_scales_scan_and_aggregation_tasks_with_row_count(
    spark, data_dir, tmp_path
):
    input_dir = write_tables(tmp_path / "parts", 12, invoice_lines=LINES)
    sc = spark.sparkContext
    status_tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", input_dir)
    try:
        report = collect_tuples(cleaning.daily_file_quality(spark, input_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [
        status_tracker.getJobInfo(job_id)
        for job_id in status_tracker.getJobIdsForGroup(input_dir)
    ]
    task_counts = [
        status_tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs
    ]
    assert task_counts.count(12) >= 2
    assert report == [(date(2011, 6, 20), len(LINES), 0, 0, 0, 0, 0, 0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_detects_duplicates_with_nulls_across_partitions(spark, data_dir, tmp_path):
    date_only_row = (*[None] * 7, date(2011, 6, 20))
    all_null_row = (None,) * 8
    rows = (
        [date_only_row] * 500
        + [all_null_row] * 300
        + [awkward.line(description="")] * 399
    )
    rows.append(awkward.line(description=None))
    input_dir = write_tables(tmp_path / "parts", 12, invoice_lines=rows)
    assert_same_rows(
        collect_tuples(cleaning.daily_file_quality(spark, input_dir)),
        [
            (date(2011, 6, 20), 900, 897, 0, 500, 500, 900, 500),
            (None, 300, 299, 0, *[300] * 4),
        ],
    )


def test_duplicates_are_aggregated_before_shuffle(spark, awkward_dir):
    lines_df = tables.INVOICE_LINES.read(spark, awkward_dir)
    plan = get_physical_plan(
        quality.count_defects(lines_df, "file_date", cleaning.DEFECTS)
    )
    plan_nodes = re.findall("Exchange|HashAggregate|FileScan", plan)
    assert plan_nodes[-3:] == ["Exchange", "HashAggregate", "FileScan"]


@pytest.mark.parametrize(("files", "count"), [(0, 0), (1, 0), (1, 7), (3, 1200)])
def test_footer_row_count_is_correct_for_split_files(spark, tmp_path, files, count):
    if not files:
        (tmp_path / "invoice_lines.parquet").mkdir()
    input_dir = write_tables(tmp_path, files, invoice_lines=LINES[:count])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert tables.footer_row_count(tables.INVOICE_LINES, spark, input_dir) == count


def test_flight_store_shuffles_without_unique_row_ids(spark, tmp_path, monkeypatch):
    shuffled_dfs = []

    def spy_in_key_ranges(*args, **kwargs):
        shuffled_dfs.append(layout.in_key_ranges(*args, **kwargs))
        return shuffled_dfs[-1]

    monkeypatch.setattr(tables, "in_key_ranges", spy_in_key_ranges)
    input_dir = write_tables(
        tmp_path, flight_summary=[("Hub", "Isle", 2, "f")] * 40_000
    )
    [report] = collect_tuples(layouts.flights_destination_store(spark, input_dir))
    baseline_df = layout.in_key_ranges(
        tables.FLIGHT_SUMMARY.read(spark, input_dir), "dest_country_name"
    )
    assert report == ("Hub", 40_000, 1, 80_000, 4)
    assert shuffle_bytes_written(*shuffled_dfs) < shuffle_bytes_written(baseline_df) / 2


def test_skewed_null_destination_is_split_across_write_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    rows = [(None, None, None, "f")] * 9000 + [
        ("", "", 1, "f"),
        ("Hub", None, 2, "g"),
    ] * 1500
    input_dir = write_tables(tmp_path, 3, flight_summary=rows)
    output_dir = str(tmp_path / "stored")
    report_df = layouts.flights_destination_store(spark, input_dir, output_dir).drop(
        "stored_files"
    )
    expected = [(None, 9000, 0, None), ("", 1500, 1, 1500), ("Hub", 1500, 0, 3000)]
    assert_same_rows(collect_tuples(report_df), expected)
    stored_df = DividedTable(spark, output_dir, tables.FLIGHT_SUMMARY.schema).read()
    assert_same_rows(collect_tuples(stored_df), rows)
    assert max_file_row_count(stored_df) <= 1500


def test_flight_store_returns_empty_report_for_empty_input(spark, empty_dir):
    assert collect_tuples(layouts.flights_destination_store(spark, empty_dir)) == []

"""Results stay correct when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerwing.operators import ordering, sampling
from ledgerwing.operators.spend import round_totals
from ledgerwing.plans import spend_sql
from ledgerwing.sources.daily_csv import read_daily_csv, write_daily_csv
from ledgerwing.sources.spend_table import merge_invoice_batch
from ledgerwing.sources.tables import INVOICE_LINES
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_tables,
)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits half a batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise ConnectionError("This failure is part of the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    parts_dir = tmp_path_factory.mktemp("parts")
    return write_tables(parts_dir, files=4, invoice_lines=awkward.INVOICE_LINES)


@pytest.fixture
def lines(spark, data_dir) -> DataFrame:
    return INVOICE_LINES.read(spark, data_dir)


def test_merge_counts_each_line_once_after_retry(lines, data_dir, tmp_path):
    for batch_filter in ("file_date < '2011-07-01'", "file_date >= '2011-07-01'"):
        table = merge_invoice_batch(
            str(tmp_path),
            fail_first_task_attempt(lines.filter(batch_filter)),
            batch_filter,
        )
    assert_matches_sql(
        round_totals(table.read()), spend_sql.DAILY_SPEND_INCREMENTAL_MERGE, data_dir
    )


def test_export_excludes_rows_from_failed_attempts(spark, lines, tmp_path):
    output_dir = str(tmp_path / "by-day")
    write_daily_csv(fail_first_task_attempt(lines), output_dir, "file_date")
    assert_same_rows(
        collect_tuples(read_daily_csv(spark, output_dir, lines.schema)),
        awkward.INVOICE_LINES,
    )


def test_sort_numbers_each_row_once_after_retry(lines):
    prices_df = lines.select("unit_price").dropna()
    numbered_df = ordering.sort_with_row_numbers(
        fail_first_task_attempt(prices_df), "unit_price"
    )
    assert collect_tuples(numbered_df) == list(
        enumerate(sorted(price for (price,) in collect_tuples(prices_df)), 1)
    )


def test_random_splits_are_deterministic_across_retries(lines):
    baseline_df = sampling.assign_random_splits(lines, [1, 3], seed=5)
    retried_df = sampling.assign_random_splits(
        fail_first_task_attempt(lines), [1, 3], seed=5
    )
    assert collect_tuples(retried_df) == collect_tuples(baseline_df)

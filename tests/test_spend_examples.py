"""Spend jobs and CSV reports match hand-computed results. The malformed lines are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from ledgerwing.plans import invoice_files, spend
from tests.awkward import INVOICE_HEADER, line
from tests.support import to_archive_rows, assert_same_rows, collect_tuples

FILES = to_archive_rows(
    {
        "b": [
            "head",
            "2,x,,3,2011-06-20 10:59:59,1e1,8.0",
            "3,x,,1, 20/06/2011 10:05 ,2,",
            "4",
        ],
        "B": ["head", "007,01,KITE,,2011-06-21 09:00:00,1.5,7.9"],
        "a": ["head", "  "],
        "c": [
            "head",
            "5,x,,3000000000,2011-06-31 10:00:00,1,",
            "6,x,,2,2011-06-20 11:00:00,15,",
        ],
    }
)


def make_sale(
    customer_id: int | None,
    invoice_time: str | None,
    unit_price: float | None,
    file_date: str,
) -> tuple:
    date_fields = {
        "invoice_date": invoice_time and f"2011-{invoice_time}",
        "file_date": f"2011-{file_date}",
    }
    return line(
        customer_id=customer_id, quantity=2, unit_price=unit_price, **date_fields
    )


def window(start: str, hours: int = 24) -> tuple[datetime, datetime]:
    window_start = datetime.fromisoformat(f"2011-{start}")
    return window_start, window_start + timedelta(hours=hours)


SALES = [
    make_sale(1, "06-20 09:00:00", 2.5, "06-20"),
    make_sale(1, "06-20 23:59:59", 2.5, "07-02"),
    make_sale(1, "06-21 00:00:00", -0.00004, "06-24"),
    make_sale(None, "06-20 10:00:00", 5.0, "06-20"),
    make_sale(3, "06-19 10:00:00", 5.0, "06-18"),
    make_sale(2, "06-25 00:00:00", None, "06-25"),
    make_sale(2, "06-22 10:00:00", None, "06-22"),
    make_sale(4, None, 99.0, "06-20"),
]
# Daily totals for SALES in descending order, each with its line count and latest file date.
EXPECTED_DAILY_TOTALS = [
    ((3, *window("06-19"), 10.0), 1, date(2011, 6, 18)),
    ((None, *window("06-20"), 10.0), 1, date(2011, 6, 20)),
    ((1, *window("06-20"), 10.0), 2, date(2011, 7, 2)),
    ((1, *window("06-21"), -0.0001), 1, date(2011, 6, 24)),
    ((2, *window("06-22"), None), 1, date(2011, 6, 22)),
    ((2, *window("06-25"), None), 1, date(2011, 6, 25)),
]


@pytest.mark.parametrize(
    "job", [spend.top_customer_days, spend.stream_top_customer_days]
)
def test_ranking_breaks_ties_by_day_and_customer_with_null_totals_last(run, job):
    expected = [
        (rank, *total)
        for rank, (total, _, _) in enumerate(EXPECTED_DAILY_TOTALS[:5], 1)
    ]
    assert sorted(run(job, invoice_lines=SALES)) == expected


@pytest.mark.parametrize(
    "job", [spend.daily_spend_incremental_merge, spend.stream_daily_spend_restart]
)
def test_day_spanning_two_batches_merges_into_one_total(run, job):
    assert_same_rows(
        run(job, invoice_lines=SALES),
        [(*total, count) for total, count, _ in EXPECTED_DAILY_TOTALS],
    )


def test_upsert_keeps_latest_file_date(run):
    def upsert_one_file_per_batch(spark, data_dir):
        return spend.stream_daily_spend_upsert(spark, data_dir, files_per_batch=1)

    expected = [(*total, file_date) for total, _, file_date in EXPECTED_DAILY_TOTALS]
    assert_same_rows(run(upsert_one_file_per_batch, invoice_lines=SALES), expected)


def test_daily_window_closes_at_three_day_watermark_and_drops_late_lines(run):
    expected = [
        (1, *window("06-20"), 5.0),
        EXPECTED_DAILY_TOTALS[1][0],
        EXPECTED_DAILY_TOTALS[3][0],
    ]
    assert_same_rows(run(spend.stream_closed_days, invoice_lines=SALES), expected)


def test_peak_hour_is_earliest_when_totals_are_tied_or_all_null(run):
    assert_same_rows(
        run(
            spend.customer_peak_hours,
            invoice_lines=[*SALES, make_sale(3, "06-01", None, "06-01")],
        ),
        [
            (1, *window("06-20 09:00", 1), 5.0),
            (None, *window("06-20 10:00", 1), 10.0),
            (3, *window("06-19 10:00", 1), 10.0),
            (2, *window("06-22 10:00", 1), None),
        ],
    )


@pytest.mark.parametrize(
    "job", [spend.invoice_csv_daily_spend, spend.invoice_csv_stream_daily_spend]
)
def test_aggregates_csv_lines_with_parseable_timestamps(run, job):
    expected = [(8, *window("06-20"), 30.0), (None, *window("06-20"), 30.0)]
    assert_same_rows(
        run(job, invoice_csv_lines=FILES), [*expected, (7, *window("06-21"), None)]
    )


def test_progress_log_lists_every_file_in_code_point_order(run):
    assert sorted(run(spend.invoice_csv_stream_progress, invoice_csv_lines=FILES)) == [
        (1, "B", 1, 1, None, None, None),
        (2, "a", 0, 1, None, None, None),
        (3, "b", 3, 2, 8, date(2011, 6, 20), 30.0),
        (4, "c", 2, 3, None, date(2011, 6, 20), 30.0),
    ]


def test_hourly_sales_include_day_first_timestamps(run):
    nine_am, ten_am, eleven_am = (
        window(time)[0] for time in ("06-21 09:00", "06-20 10:00", "06-20 11:00")
    )
    assert_same_rows(
        run(invoice_files.invoice_csv_hourly_sales, invoice_csv_lines=FILES),
        [
            (
                ten_am,
                2,
                1,
                ten_am.replace(minute=5),
                ten_am.replace(minute=59, second=59),
                32.0,
            ),
            (eleven_am, 1, 0, eleven_am, eleven_am, 30.0),
            (nine_am, 1, 0, nine_am, nine_am, None),
            (None, 2, 0, None, None, None),
        ],
    )


def test_rows_use_schema_inferred_across_all_files(spark, run):
    rows = run(invoice_files.invoice_csv_inferred_rows, invoice_csv_lines=FILES)
    expected_types = ["int", "string", "string", "bigint", "string", "double", "double"]
    assert [row[-1] for row in rows] == [expected_types] * 6
    assert [row[:-1] for row in rows[:4]] == [
        ("b", "2", "x", None, "3", "2011-06-20 10:59:59", "10.0", "8.0"),
        ("b", "3", "x", None, "1", " 20/06/2011 10:05 ", "2.0", None),
        ("b", "4", *[None] * 6),
        ("B", "7", "01", "KITE", None, "2011-06-21 09:00:00", "1.5", "7.9"),
    ]
    assert collect_tuples(
        spark.sql("SELECT sum(quantity) FROM retail_lines_inferred")
    ) == [(3000000006,)]
    [single_file_row] = run(
        invoice_files.invoice_csv_inferred_rows, invoice_csv_lines=FILES[4:6]
    )
    assert (single_file_row[5], single_file_row[-1][4]) == (
        "2011-06-21 09:00:00",
        "timestamp",
    )


def test_types_and_profile_are_computed_per_non_empty_file(run):
    type_rows = run(invoice_files.invoice_csv_inferred_types, invoice_csv_lines=FILES)
    inferred = {
        (file, column): (type_name, count)
        for file, column, type_name, count in type_rows
    }
    assert len(inferred) == 21 and [
        inferred["c", column] for column in INVOICE_HEADER.split(",")
    ] == list(
        zip(
            ["int", "string", "string", "bigint", "string", "int", "string"],
            [2, 2, 0, 2, 2, 2, 0],
        )
    )
    assert (inferred["B", "InvoiceDate"], inferred["b", "UnitPrice"]) == (
        ("timestamp", 1),
        ("double", 2),
    )
    profile = run(invoice_files.invoice_csv_daily_profile, invoice_csv_lines=FILES)
    assert len(profile) == 9
    assert_same_rows(
        [row[1:] for row in profile if row[0] == "c"],
        [
            ("quantity", 1, 2.0, None, 2.0, 2.0),
            ("unit_price", 2, 8.0, 98**0.5, 1.0, 15.0),
            ("customer_id", 0, *[None] * 4),
        ],
    )


def test_rejected_line_reports_first_failed_check(run):
    assert run(invoice_files.invoice_csv_rejected_lines, invoice_csv_lines=FILES) == [
        ("b", "3,x,,1, 20/06/2011 10:05 ,2,", "bad_date"),
        ("b", "4", "field_count"),
        ("c", "5,x,,3000000000,2011-06-31 10:00:00,1,", "bad_quantity"),
    ]

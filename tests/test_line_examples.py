"""Tests for invoice line and billing period jobs against hand-computed results."""

from datetime import date, datetime, timezone

import pytest

from ledgerwing.plans import cleaning, dates, features, lines, profiles
from tests.awkward import line
from tests.support import assert_same_rows

UNDATED = {"invoice_date": None, "file_date": "2011-06-20"}


def make_description_lines(*descriptions: str | None) -> list[tuple]:
    return [line(description=description) for description in descriptions]


def make_period_rows(*periods: tuple) -> list[tuple]:
    return [(period_id, None, *bounds) for period_id, bounds in enumerate(periods)]


def test_invoice_is_excluded_by_exact_string_match(run):
    rows = [
        line(invoice_no) for invoice_no in ("536365", "C536365", "0536365", "", None)
    ]
    actual = run(lines.lines_except_invoice, invoice_lines=rows)
    assert actual == [
        (invoice_no, "RED KITE") for invoice_no in ("C536365", "0536365", "")
    ]


def test_postage_filter_matches_either_condition_when_the_other_is_null(run):
    matching_rows = [
        line("1", "DOT", None, unit_price=600.1),
        line("1", "DOT", "APOSTAGE", unit_price=None),
    ]
    excluded_rows = [
        line("1", "DOT", "postage", unit_price=600.0),
        line("1", "dot", "POSTAGE"),
    ]
    assert run(lines.postage_lines, invoice_lines=matching_rows + excluded_rows) == [
        (*row, True) for row in matching_rows
    ]


def test_expensive_lines_excludes_threshold_and_null_prices(run):
    rows = [line(description=None, unit_price=price) for price in (250.0, 250.01, None)]
    assert run(lines.expensive_lines, invoice_lines=rows) == [(None, 250.01)]


def test_price_rounding_applies_half_up_and_half_even(run):
    expected = [
        (2.5, 3, 2),
        (3.5, 4, 4),
        (-2.5, -3, -2),
        (2.51, 3, 3),
        (None, None, None),
    ]
    actual = run(
        lines.price_rounding,
        invoice_lines=[line(unit_price=row[0]) for row in expected],
    )
    assert actual == [("001", *row) for row in expected]


def test_cube_udfs_are_exact_and_return_null_on_type_mismatch(run):
    rows = [line(quantity=units) for units in (-3, 10**9, None)]
    expected_strings = [(-3, "-27"), (10**9, "1" + "0" * 27), (None, None)]
    assert run(lines.custom_function_cube, invoice_lines=rows) == expected_strings
    expected_doubles = [(-3, -27.0, None), (10**9, 1e27, None), (None, None, None)]
    assert run(lines.custom_function_in_sql, invoice_lines=rows) == expected_doubles


def test_label_falls_back_to_customer_id_only_for_null_description(run):
    expected = [("", 7, ""), (None, -4, "-4"), (None, None, None)]
    rows = [
        line(description=description, customer_id=customer_id)
        for description, customer_id, _ in expected
    ]
    assert run(cleaning.line_first_known_label, invoice_lines=rows) == expected


def test_drop_and_fill_distinguish_null_from_empty_string(run):
    rows = [
        line(None, None),
        line("", None, ""),
        line("1", "", None),
        line("null", "", " ", 0),
    ]
    assert run(cleaning.drop_unidentified_lines, invoice_lines=rows) == rows[1:]
    assert run(cleaning.drop_incomplete_lines, invoice_lines=rows) == rows[3:]
    filled = [line("all", "all"), line("", "all", ""), *rows[2:]]
    assert run(cleaning.fill_missing_codes, invoice_lines=rows) == filled
    replaced = [
        line(None, "5"),
        line("", "5", "UNKNOWN"),
        line("1", "", "No Value"),
        rows[3],
    ]
    assert run(cleaning.fill_and_replace_defaults, invoice_lines=rows) == replaced


def test_cleaning_deduplicates_after_normalization(run):
    rows = [line(description=" straße ", file_date="2011-06-22"), line(None, None)]
    rows += make_description_lines("STRASSE", "  ", None)
    counts = {"STRASSE": 2, "UNKNOWN": 1, "No Value": 1}
    expected = [
        (*line(description=description)[:7], n, date(2011, 6, 20))
        for description, n in counts.items()
    ]
    assert_same_rows(run(cleaning.invoice_cleaning, invoice_lines=rows), expected)


def test_quality_issues_are_counted_per_daily_file(run):
    rows = [
        line(description="", customer_id=None, **UNDATED)
    ] * 3 + make_description_lines(None, " ")
    rows += [
        line(quantity=None, invoice_date="2011-06-20 23:59:59", file_date="2011-06-21")
    ]
    assert sorted(run(cleaning.daily_file_quality, invoice_lines=rows)) == [
        (date(2011, 6, 20), 5, 2, 0, 3, 3, 4, 0),
        (date(2011, 6, 21), 1, 0, 1, 0, 0, 0, 1),
    ]


def test_summaries_ignore_nulls_per_column(run):
    rows = [line("10", "", None, 1, customer_id=None)]
    rows.append(line("9", "a", None, 3, unit_price=None, customer_id=None))
    assert_same_rows(
        run(profiles.invoice_numeric_summary, invoice_lines=rows),
        [
            ("quantity", 2, 2.0, 2**0.5, 1.0, 1.0, 3.0),
            ("unit_price", 1, 1.25, None, 0.0, 1.25, 1.25),
            ("customer_id", 0, *[None] * 5),
        ],
    )
    assert_same_rows(
        run(profiles.invoice_text_summary, invoice_lines=rows),
        [
            ("invoice_no", 2, "10", "9"),
            ("stock_code", 2, "", "a"),
            ("description", 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [([1, 3, 2, None], (3, 0.5)), ([2, 2], (2, None)), ([1], (1, None))],
)
def test_correlation_requires_two_pairs_and_nonzero_variance(run, prices, expected):
    rows = [
        line(quantity=units, unit_price=price) for units, price in enumerate(prices)
    ]
    assert_same_rows(
        run(profiles.quantity_price_correlation, invoice_lines=rows), [expected]
    )


def test_crosstab_and_frequent_values_include_nulls(run):
    pairs = [("null", -1)] * 97 + [(None, None)] * 2 + [("rare", 0)]
    rows = [line(stock_code=code, quantity=units) for code, units in pairs]
    counts = [("null", -1, 97), (None, None, 2), ("rare", 0, 1)]
    assert_same_rows(run(profiles.stock_quantity_crosstab, invoice_lines=rows), counts)
    assert_same_rows(
        run(profiles.frequent_values_exact, invoice_lines=rows),
        [
            ("stock_code", "null", 97),
            ("stock_code", None, 2),
            ("quantity", "-1", 97),
            ("quantity", None, 2),
        ],
    )


def test_train_test_split_cutoff_is_midnight(run):
    last_train_row = line(
        "1", None, None, None, "2011-06-30 23:59:59.999999", None, None
    )
    first_test_row = line(invoice_date="2011-07-01")
    assert_same_rows(
        run(
            features.prepared_time_split,
            invoice_lines=[last_train_row, first_test_row, line(**UNDATED)],
        ),
        [
            ("1", None, None, 0, last_train_row[4], 0.0, 0, "Thursday", "train"),
            (*first_test_row[:7], "Friday", "test"),
        ],
    )


def test_line_ages_use_one_utc_run_timestamp(run):
    start_time = datetime.now(timezone.utc)
    dated_row, undated_row = run(
        dates.line_age_at_run, invoice_lines=[line(), line(**UNDATED)]
    )
    run_time, run_date, age_days = dated_row[2:]
    assert (
        start_time
        <= run_time.replace(tzinfo=timezone.utc)
        <= datetime.now(timezone.utc)
    )
    assert (run_date, age_days) == (
        run_time.date(),
        (run_date - date(2011, 6, 20)).days,
    )
    assert undated_row[2:] == (run_time, run_date, None)


def test_date_shifts_cross_year_boundary(run):
    rows = [
        line(invoice_date="2010-12-30 23:59:59", file_date="2010-12-28"),
        line(**UNDATED),
    ]
    assert run(dates.invoice_date_shifts, invoice_lines=rows) == [
        ("700001", date(2010, 12, 30), date(2010, 12, 25), date(2011, 1, 4), -2),
        ("700001", *[None] * 4),
    ]


def test_iso_and_day_first_formats_parse_same_strings_differently(run):
    rows = make_period_rows((" 2017-12-11", "2017-20-12"), ("2011-02-29", "2011-1-05"))
    expected_iso = [(0, date(2017, 12, 11), None), (1, None, None)]
    assert run(dates.period_iso_dates, billing_periods=rows) == expected_iso
    assert run(dates.period_day_first_dates, billing_periods=rows) == [
        (
            0,
            date(2017, 11, 12),
            date(2017, 12, 20),
            datetime(2017, 11, 12),
            datetime(2017, 12, 20),
        ),
        (1, *[None] * 4),
    ]


def test_period_lengths_assume_31_day_months_except_between_month_ends(run):
    rows = make_period_rows(
        ("2016-01-01", "2017-05-22"), ("2011-31-01", "2011-02-28"), ("open", None)
    )
    assert run(dates.period_lengths, billing_periods=rows) == [
        (0, date(2016, 1, 1), date(2017, 5, 22), -507, -16.67741935),
        (1, date(2011, 1, 31), date(2011, 2, 28), -28, -1.0),
        (2, *[None] * 4),
    ]

"""Tests for date functions, string functions and UDFs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerwing.functions import dates, text
from ledgerwing.functions.custom import make_udf, register_udf
from ledgerwing.plans.dates import line_age_at_run
from ledgerwing.plans.lines import custom_function_cube
from ledgerwing.session import settings
from tests import awkward
from tests.support import collect_tuples, make_text_df

TIME_ZONES = ["UTC", "America/New_York", "Pacific/Kiritimati"]


@pytest.mark.parametrize(
    ("form", "written", "miswritten"),
    [
        ("dd.MM.yyyy", "05.11.2011", "05-11-2011"),
        ("yyyyMMdd", "20111105", "2011115"),
        ("d MMM yyyy", "5 Nov 2011", "31 Nov 2011"),
        ("'day' dd 'of' MM/yy", "day 05 of 11/11", "day 05 of 13/11"),
        ("yyyy-MM-dd[ HH:mm]", "2011-11-05", "2011-11-05 25:00"),
    ],
)
def test_parse_date_supports_custom_formats(spark, form, written, miswritten):
    parsed_df = make_text_df(spark, [written, miswritten]).select(
        dates.parse_date(F.col("text"), form)
    )
    assert collect_tuples(parsed_df) == [(date(2011, 11, 5),), (None,)]


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_ntz_conversions_are_independent_of_session_time_zone(spark, zone):
    timestamps = [
        datetime(2011, 3, 13, 2, 30),
        datetime(2011, 11, 6, 1, 30, 0, 1),
        datetime(1969, 1, 1),
    ]
    timestamp_col = dates.ntz_to_timestamp(F.col("text").cast("timestamp_ntz"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_text_df(spark, list(map(str, timestamps)))
        actual = collect_tuples(
            df.select(
                timestamp_col.cast("double"), dates.timestamp_to_ntz(timestamp_col)
            )
        )
    assert actual == [
        (ts.replace(tzinfo=timezone.utc).timestamp(), ts) for ts in timestamps
    ]


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_lines_share_one_utc_run_timestamp(spark, awkward_dir, zone):
    start_time = datetime.now(timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = line_age_at_run(spark, awkward_dir).collect()
    (run_time,) = {row.run_time for row in rows}
    assert (
        start_time
        <= run_time.replace(tzinfo=timezone.utc)
        <= datetime.now(timezone.utc)
    )
    assert len(rows) == len(awkward.INVOICE_LINES)
    for row in rows:
        assert row.run_date == run_time.date()
        assert row.age_days == (
            row.invoice_date and (row.run_date - row.invoice_date.date()).days
        )


def test_terms_and_placeholders_are_treated_as_literals(spark):
    terms = ["A.", "A.B", "(é)"]
    result_df = make_text_df(spark, ["AXB (é) A.B A."]).select(
        text.mask_terms(F.col("text"), terms, "$1\\"),
        text.first_term(F.col("text"), terms),
    )
    assert collect_tuples(result_df) == [("AXB $1\\ $1\\ $1\\", "(é)")]


def test_parse_timestamp_handles_custom_format_and_dst_gap(spark):
    df = make_text_df(
        spark, [" 2011-13-03 02:30 ", "2017-20-12", "2017-12-20", "2011-31-04"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = collect_tuples(
            df.select(dates.parse_timestamp(F.col("text"), "yyyy-dd-MM[ HH:mm]"))
        )
    assert actual == [
        (datetime(2011, 3, 13, 2, 30),),
        (datetime(2017, 12, 20),),
        (None,),
        (None,),
    ]


def test_first_term_prefers_longest_match_at_same_position(spark):
    first_match = text.first_term(F.col("text"), ["RED", "REDWOOD"])
    assert collect_tuples(make_text_df(spark, ["A REDWOOD"]).select(first_match)) == [
        ("REDWOOD",)
    ]


def test_job_applies_user_supplied_function(spark, awkward_dir):
    actual = collect_tuples(
        custom_function_cube(spark, awkward_dir, lambda number: [number % 2])
    )
    assert all(
        result == (None if units is None else f"[{units % 2}]")
        for units, result in actual
    )


@pytest.mark.parametrize(
    ("result_type", "result", "expected"),
    [
        ("double", 8.0, 8.0),
        ("double", 8, None),
        ("int", 2**31 - 1, 2**31 - 1),
        ("int", 2**31, None),
        ("bigint", True, None),
        ("string", 8, None),
        ("date", date(2011, 7, 1), date(2011, 7, 1)),
        (None, 10**30, str(10**30)),
        (None, None, None),
    ],
)
def test_udf_enforces_declared_return_type(spark, result_type, result, expected):
    udf = make_udf(lambda _: result, result_type)
    assert collect_tuples(spark.range(1).select(udf("id"))) == [(expected,)]


def test_registered_udfs_accept_multiple_or_nested_arguments(spark):
    register_udf(spark, "repeated", lambda word, times: word * times)
    register_udf(spark, "list_sum", sum, "bigint")
    result_df = spark.sql("""
        SELECT repeated(word, times), list_sum(list)
        FROM VALUES ('ab', 2, array(1, 2)), ('ab', NULL, NULL) AS cases(word, times, list)
        """)
    assert collect_tuples(result_df) == [("abab", 3), (None, None)]

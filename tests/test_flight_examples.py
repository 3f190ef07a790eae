"""Tests for flight jobs against hand-computed results. Malformed lines are synthetic."""

import pytest

from ledgerwing.plans import flights
from tests.support import to_archive_rows, assert_same_rows

ROUTES = [
    ("Hub", "Isle", 7, "b"),
    ("Hub", "Isle", 7, "a"),
    ("hub", "Hub", 7, "a"),
    (None, "Isle", 7, "a"),
    ("", "", -4, "a"),
    ("Isle", "Hub", 12, "a"),
    ("Isle", None, None, "a"),
]
CSV_LINES = to_archive_rows(
    {
        "d/2010-summary.csv": [
            "head",
            "Hub,Isle,2",
            "",
            '"A, B",Hub,"4"',
            ",Hub,4",
            "Short",
        ],
        "d/undated.csv": [
            "head",
            "Hub,Isle,2",
            "Hub,,2",
            "hub,Hub,2.5",
            "Z,Hub,-1,extra",
        ],
    }
)
JSON_LINES = to_archive_rows(
    {
        "d/2010-summary.json": [
            '{"count":5,"DEST_COUNTRY_NAME":"Hub","share":1,"legs":[]}',
            '{"count":"5","DEST_COUNTRY_NAME":"","share":2.0,"gone":null}',
            '{"cut":',
        ]
    }
)


def test_domestic_flag_requires_exact_country_match(run):
    flags = [False, False, False, None, True, False, None]
    expected = [(*route, flag, 1) for route, flag in zip(ROUTES, flags)]
    assert run(flights.flight_domestic_flag, flight_summary=ROUTES) == expected


def test_reshape_preserves_values_and_nulls(run):
    expected = [
        ("", "", -4, "-4"),
        ("Isle", "Hub", 12, "12"),
        ("Isle", None, None, None),
    ]
    assert run(flights.flight_column_reshape, flight_summary=ROUTES[4:]) == expected


def test_even_numbers_are_less_than_row_count(run):
    assert run(flights.even_numbers, flight_summary=ROUTES) == [(0,), (2,), (4,), (6,)]


def test_distinct_counts_include_nulls_for_origins_and_routes_but_not_destinations(run):
    assert run(flights.flight_count_summary, flight_summary=ROUTES) == [
        (7, 12, 6.0, 4, 4, 6)
    ]
    expected_routes = [(origin, destination) for destination, origin, *_ in ROUTES[1:]]
    assert_same_rows(
        run(flights.distinct_routes, flight_summary=ROUTES), expected_routes
    )


def test_busiest_rows_break_ties_by_name_and_file(run):
    expected = [
        (rank, *ROUTES[index]) for rank, index in enumerate([5, 3, 1, 0, 2, 4], 1)
    ]
    assert run(flights.busiest_flight_rows, flight_summary=ROUTES) == expected

"""Tests for projections, filters, appends, null handling and nested columns."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerwing.operators import columns, filters, nested
from ledgerwing.operators.combine import append
from ledgerwing.plans import flights, lines, packing
from ledgerwing.sources.tables import create_dataframe
from tests.support import collect_tuples

ROWS = [("a", "007", 1), (None, "C7", 3), ("", None, None)]


@pytest.fixture(scope="module")
def table(spark):
    return create_dataframe(
        spark, ROWS, "`Long Name-1.x` string, Code string, units bigint"
    )


def test_project_accepts_case_insensitive_names_sql_and_columns(table):
    projected_df = columns.project(
        table,
        "long name-1.X",
        "`Long Name-1.x` AS `new col`",
        F.col("UNITS") + 1,
        "code",
    )
    assert (projected_df.columns[:2], projected_df.columns[3]) == (
        ["Long Name-1.x", "new col"],
        "Code",
    )
    assert collect_tuples(projected_df)[0] == ("a", "a", 2, "007")
    assert columns.project(table, "*", "1 AS one").columns == [*table.columns, "one"]
    assert collect_tuples(
        columns.project(table, "avg(units)", "count(DISTINCT code)")
    ) == [(2.0, 2)]


def test_sql_and_column_expressions_derive_and_filter_identically(table):
    units = F.col("units")
    derived_df = columns.derive(
        table, {"text": "power(units, 2) + 5", "code": units**2 + 5}
    )
    assert collect_tuples(derived_df.select("text", "code")) == [
        (6.0, 6.0),
        (14.0, 14.0),
        (None, None),
    ]
    sql_filtered_df = filters.keep(table, "units < 2", "code != 'C7'")
    column_filtered_df = filters.keep(table, F.col("code") != "C7", units < 2)
    assert (
        collect_tuples(sql_filtered_df)
        == collect_tuples(column_filtered_df)
        == ROWS[:1]
    )


def test_jobs_accept_column_expressions_in_place_of_sql_defaults(spark, awkward_dir):
    units = F.col("quantity").cast("bigint")
    price = F.col("unit_price")
    formulas = {
        "real_quantity": (units * price) ** 2 + 5,
        "below_price": units * 200 + 994 < price,
    }
    conditions = [F.col("origin_country_name") != "Croatia", F.col("flight_count") < 2]
    for job, exprs in (
        (lines.line_formulas, formulas),
        (flights.rare_routes, conditions),
    ):
        assert collect_tuples(job(spark, awkward_dir, exprs)) == collect_tuples(
            job(spark, awkward_dir)
        )


def test_add_constants_infers_types_from_python_values(table):
    result_df = columns.add_constants(table, {"whole": 5, "word": "units", "real": 5.0})
    assert result_df.dtypes[3:] == [
        ("whole", "int"),
        ("word", "string"),
        ("real", "double"),
    ]
    assert collect_tuples(result_df)[0][3:] == (5, "units", 5.0)


def test_rename_can_swap_column_names(table):
    swapped_df = columns.rename(table, {"code": "units", "units": "Code"})
    assert swapped_df.columns == ["Long Name-1.x", "units", "Code"]


def test_convert_returns_null_for_invalid_casts(table):
    converted_df = columns.convert(table, {"code": "int"})
    assert collect_tuples(converted_df.select("code")) == [(7,), (None,), (None,)]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: columns.rename(df, {"unit": "n"}),
        lambda df: columns.drop(df, "code", "unit"),
        lambda df: columns.convert(df, {"unit": "int"}),
    ],
)
def test_operators_reject_unknown_column(table, operator):
    with pytest.raises(ValueError, match="No column named 'unit'"):
        operator(table)


def test_exclude_codes_compares_as_strings(table):
    assert collect_tuples(filters.exclude_codes(table, "code", 7)) == ROWS[:2]
    assert collect_tuples(filters.exclude_codes(table, "code", "007", "x")) == ROWS[1:2]


def test_create_dataframe_supports_explicit_copied_or_inferred_schema(spark, table):
    same_schema_df = create_dataframe(spark, [("b", "8", 2)], table)
    assert collect_tuples(append(table, same_schema_df, same_schema_df)) == [
        *ROWS,
        ("b", "8", 2),
        ("b", "8", 2),
    ]
    assert create_dataframe(spark, [(1,), (2,)]).dtypes == [("_1", "bigint")]
    for invalid_row in [("five",), (None,), (1, 2)]:
        with pytest.raises(PySparkException):
            create_dataframe(spark, [invalid_row], "units bigint NOT NULL")


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("units"),
        lambda df: columns.convert(df, {"units": "string"}),
        lambda df: columns.project(df, "code", "Long Name-1.x", "units"),
    ],
)
def test_append_rejects_schema_mismatch(table, change):
    with pytest.raises(ValueError, match="Expected the columns"):
        append(table, change(table))


def test_unpack_struct_extracts_one_or_all_fields(table):
    packed_df = nested.pack_struct(table, "all in", table.columns)
    assert packed_df.columns == ["all in"]
    assert (
        collect_tuples(nested.unpack_struct(packed_df, "all in").drop("all in")) == ROWS
    )
    assert collect_tuples(
        nested.unpack_struct(packed_df, "all in", "units").drop("all in")
    ) == [(1,), (3,), (None,)]


def test_nested_columns_can_be_queried_with_sql(spark, awkward_dir):
    packing.line_struct_fields(spark, awkward_dir)
    packing.description_map_entries(spark, awkward_dir)
    struct_query = "SELECT packed.* FROM packed_lines WHERE packed.description = 'null'"
    map_query = (
        "SELECT invoice_of FROM description_maps WHERE invoice_of['null'] IS NOT NULL"
    )
    assert collect_tuples(spark.sql(struct_query)) == [("null", "700001")]
    assert collect_tuples(spark.sql(map_query)) == [({"null": "700001"},)]

"""Tests for CSV parsing, casting, inference, validation and export. Malformed lines are synthetic."""

import csv
import io
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerwing.functions.parsing import parse_integer_part
from ledgerwing.plans import invoice_files
from ledgerwing.sources import feeds
from ledgerwing.sources.csv_files import (
    field_count,
    read_csv,
    record_schema,
    split_fields,
)
from ledgerwing.sources.daily_csv import read_daily_csv
from ledgerwing.sources.text_files import FolderFiles
from tests import awkward
from tests.support import (
    to_archive_rows,
    assert_same_rows,
    collect_tuples,
    make_text_df,
    write_files,
    write_tables,
)

one_line_fields = st.lists(st.text(',"\\ \t#a1é🎁', max_size=5), min_size=1, max_size=6)


def to_csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@given(
    st.lists(one_line_fields, min_size=50, max_size=100),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_csv_writer_output(spark, records, quoting):
    lines_df = make_text_df(
        spark, [to_csv_line(fields, quoting) for fields in records], "line_text"
    )
    parsed_df = split_fields(lines_df, list("abcd")).select(
        field_count(F.col("line_text")), *"abcd"
    )
    expected = [
        (len(row), *(field or None for field in (row + [""] * 4)[:4]))
        for row in records
    ]
    assert collect_tuples(parsed_df) == expected


def test_quote_in_unquoted_field_is_literal(spark):
    lines_df = make_text_df(spark, ['1,9" BOWL,12" LID,2'], "line_text")
    parsed_df = split_fields(lines_df, list("abcd")).select(
        field_count(F.col("line_text")), *"abcd"
    )
    assert collect_tuples(parsed_df) == [(4, "1", '9" BOWL', '12" LID', "2")]


def test_split_fields_handles_many_commas_without_truncation(spark):
    commas = "," * 30_000
    lines_df = make_text_df(
        spark, [f'1,"x"{commas}', f'1,"{commas}",2', f"1{commas}"], "line_text"
    )
    parsed_df = split_fields(lines_df, list("abc")).select(
        field_count(F.col("line_text")), *"abc"
    )
    expected = [
        (30_002, "1", "x", None),
        (3, "1", commas, "2"),
        (30_001, "1", None, None),
    ]
    assert collect_tuples(parsed_df) == expected


@pytest.mark.parametrize("form", ["archive", "folder"])
def test_load_keeps_rows_with_special_characters_and_overflowing_ids(
    spark, tmp_path, form
):
    shared_fields = ",3,2011-06-24 09:30:00,1.5,"
    files = {
        "f": [
            "head",
            f'1,"2",A\uffffB{shared_fields}7.0',
            f"1,2,C{shared_fields}99999999999999999999.0",
            "\t",
        ]
    }
    if form == "folder":
        write_files(tmp_path / "invoice_csv", files)
    data_dir = write_tables(
        tmp_path, invoice_csv_lines=to_archive_rows(files) * (form == "archive")
    )
    shared_values = 3, datetime(2011, 6, 24, 9, 30), 1.5
    assert collect_tuples(invoice_files.invoice_csv_load(spark, data_dir)) == [
        ("f", "1", "2", "A\uffffB", *shared_values, 7),
        ("f", "1", "2", "C", *shared_values, None),
        ("f", "\t", *[None] * 6),
    ]
    counts = collect_tuples(invoice_files.invoice_csv_validated_load(spark, data_dir))
    assert sorted(counts) == [("f", "accepted", 2), ("f", "field_count", 1)]


def test_parse_integer_part_preserves_bigint_precision(spark):
    cases = {
        "9007199254740993.0": 9007199254740993,
        "-7.99999999999999999999": -7,
        ".5": 0,
        "2.0017E4": 20017,
        "9223372036854775808.0": None,
        "1e30": None,
        "7,5": None,
    }
    parsed_df = make_text_df(spark, list(cases)).select(
        "text", parse_integer_part(F.col("text"))
    )
    assert dict(collect_tuples(parsed_df)) == cases


def test_load_registers_view_and_exposes_schema(spark, awkward_dir):
    loaded_df = invoice_files.invoice_csv_load(spark, awkward_dir)
    assert record_schema(loaded_df) == feeds.INVOICE_SCHEMA
    assert_same_rows(
        collect_tuples(spark.sql("SELECT * FROM retail_lines")),
        collect_tuples(loaded_df),
    )


def test_validated_load_either_accepts_or_quarantines_each_line(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path / "checked")
    counts_df = invoice_files.invoice_csv_validated_load(
        spark, awkward_dir, target=target
    )
    accepted_df = spark.read.parquet(f"{target}/outcome=accepted").drop("line_text")
    quarantine_df = spark.read.parquet(target).filter("outcome != 'accepted'")
    loaded_df = invoice_files.invoice_csv_load(spark, awkward_dir)

    assert accepted_df.dtypes == loaded_df.dtypes
    assert accepted_df.exceptAll(loaded_df).isEmpty()
    assert_same_rows(
        collect_tuples(quarantine_df.select("file_name", "line_text", "outcome")),
        collect_tuples(invoice_files.invoice_csv_rejected_lines(spark, awkward_dir)),
    )
    total = counts_df.agg(F.sum("line_count")).first()[0]
    assert accepted_df.count() + quarantine_df.count() == total == loaded_df.count()


SPECIAL_CHARS = ',"\\ \t\r\n\x00\ufeff#a'
any_text = (
    st.none() | st.text(SPECIAL_CHARS + "N0é🎁", max_size=6) | st.text(max_size=4)
)
any_invoice_line = st.tuples(
    any_text,
    any_text,
    any_text,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none()
    | st.datetimes(datetime(1900, 1, 1)).map(
        lambda timestamp: timestamp.replace(fold=0)
    ),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.dates(date(2011, 6, 29), date(2011, 7, 2)),
)


@given(st.lists(any_invoice_line, min_size=40, max_size=60))
@example(
    [awkward.line(*["".join(chars)] * 3) for chars in product(SPECIAL_CHARS, repeat=3)]
)
def test_export_round_trips_arbitrary_values(spark, tmp_path_factory, lines):
    data_dir = write_tables(tmp_path_factory.mktemp("export"), invoice_lines=lines)
    actual = collect_tuples(invoice_files.invoice_daily_csv_export(spark, data_dir))
    assert sorted(map(repr, actual)) == sorted(map(repr, lines))


def test_export_is_partitioned_by_day_and_readable_by_csv_readers(spark, tmp_path):
    lines = [
        awkward.line(description='9" BOWL, SMALL', invoice_date=f"2011-{day} 10:00:00")
        for day in ("06-29", "06-30", "06-30", "07-01")
    ]
    target = tmp_path / "by-day"
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    schema = invoice_files.invoice_daily_csv_export(spark, data_dir, str(target)).schema

    for file in target.rglob("*.csv"):
        header, *body = file.read_text().splitlines()
        assert header == awkward.INVOICE_HEADER
        assert all(file.parent.name.removeprefix("file_date=") in text for text in body)
    loaded_df = read_csv(
        FolderFiles(spark, str(target), "*/*.csv"), feeds.INVOICE_SCHEMA
    )
    assert_same_rows(
        collect_tuples(loaded_df.drop("file_name")), [line[:-1] for line in lines]
    )
    july_df = read_daily_csv(spark, str(target), schema, "*=2011-07-*")
    assert collect_tuples(july_df) == lines[-1:]


def test_export_splits_skewed_day_of_duplicates_across_tasks(spark, tmp_path):
    low_volume_lines = [
        awkward.line(invoice_date=f"2011-07-0{day}") for day in range(1, 6)
    ]
    data_dir = write_tables(
        tmp_path, invoice_lines=low_volume_lines + [awkward.line()] * 6000
    )
    invoice_files.invoice_daily_csv_export(spark, data_dir, str(tmp_path / "by-day"))
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.rglob("*.csv")
    ]
    assert sum(row_counts) == 6005 and max(row_counts) < 2500


def test_export_does_not_overwrite_existing_path(spark, awkward_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        invoice_files.invoice_daily_csv_export(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"

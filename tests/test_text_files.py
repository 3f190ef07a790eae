"""Folder and archive file sources return the same rows."""

import gzip

import pytest
from ledgerwing.session import settings
from ledgerwing.sources import text_files
from ledgerwing.sources.text_files import ArchivedFiles, FolderFiles, open_files
from ledgerwing.sources.unpacking import unpack_csv
from tests import awkward
from tests.support import (
    to_archive_rows,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    write_files,
    write_tables,
)


@pytest.fixture(scope="module")
def folders_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("folders") / "raw data+é"
    for feed, files in awkward.FEED_FILES.items():
        write_files(data_dir / feed, files)
    return str(data_dir)


@pytest.mark.parametrize(
    ("pattern", "days"),
    [
        ("*/*.csv", {"06-30", "07-01", "07-02"}),
        ("*/2011-07-0?.csv", {"07-01", "07-02"}),
        ("shop+b/*-0[2-9].csv", {"07-02"}),
        ("*/*-0[!2].csv", {"07-01"}),
        ("*/2011-{06-*,07-02}.csv", {"06-30", "07-02"}),
        ("shop a", {"06-30"}),
    ],
)
def test_glob_matches_same_files_in_folder_and_archive(
    spark, folders_dir, awkward_dir, pattern, days
):
    folder_files = open_files(spark, folders_dir, "invoice_csv", pattern)
    archived_files = open_files(spark, awkward_dir, "invoice_csv", pattern)
    assert (type(folder_files), type(archived_files)) == (FolderFiles, ArchivedFiles)
    lines = collect_tuples(folder_files.lines(skip_header=True))
    assert {name[-9:-4] for name, _ in lines} == days
    assert_same_rows(lines, collect_tuples(archived_files.lines(skip_header=True)))
    assert folder_files.header() == archived_files.header() == awkward.INVOICE_HEADER


def test_large_file_is_read_in_splits_and_skips_header_once(spark, tmp_path):
    body = ["head" if number % 100 == 0 else f"line {number}" for number in range(5000)]
    files = FolderFiles(
        spark, write_files(tmp_path, {"big.csv": ["head", *body]}, "\r\n")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = files.lines(skip_header=True)
        assert lines_df.rdd.getNumPartitions() > 4
        assert_same_rows(collect_tuples(lines_df), [("big.csv", text) for text in body])


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress(b"head\na,b\n"))
    lines_df = FolderFiles(spark, str(tmp_path)).lines(skip_header=True)
    assert collect_tuples(lines_df) == [("day.csv.gz", "a,b")]


def test_unpacking_archive_preserves_lines_and_file_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "LINES_PER_STRETCH", 20)
    lines = to_archive_rows(
        {"a.csv": ["  ", "1,001,STRAY\rRETURN"]} | awkward.INVOICE_FILES
    )
    archived_files = open_files(
        spark, write_tables(tmp_path, invoice_csv_lines=lines), "invoice_csv"
    )
    unpacked_files, parts = unpack_csv(
        archived_files, str(tmp_path / "files"), awkward.INVOICE_HEADER
    )
    part_paths = sorted(
        (tmp_path / "files").rglob("*.txt"), key=lambda file: file.stat().st_mtime
    )
    part_names = [str(file.relative_to(tmp_path / "files")) for file in part_paths]
    source_by_part = dict(
        zip(part_names, (part.file_name for part in parts), strict=True)
    )
    two_part_file = "shop a/2011-06-30.csv"
    assert list(source_by_part.values()) == sorted(
        ["a.csv", two_part_file, *awkward.INVOICE_FILES]
    )
    assert all(
        file.read_text().startswith(awkward.INVOICE_HEADER + "\n")
        for file in part_paths
    )
    restored = [
        (source_by_part[name], text)
        for name, text in collect_tuples(unpacked_files.lines(skip_header=True))
    ]
    assert_same_rows(restored, collect_tuples(archived_files.lines(skip_header=True)))


def test_skips_only_first_line_of_each_file_even_if_blank(spark, tmp_path):
    files = {f"{n}.csv": ["head" * (n % 2), *["\t", "row"] * n] for n in range(9)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        lines = collect_tuples(
            FolderFiles(spark, write_files(tmp_path, files)).lines(skip_header=True)
        )
    assert_same_rows(
        lines,
        [(name, text) for name, file_lines in files.items() for text in file_lines[1:]],
    )


def test_glob_literal_prefix_is_pushed_down_to_archive_scan(spark, awkward_dir):
    lines_df = open_files(spark, awkward_dir, "invoice_csv", "shop a/2011-*").lines()
    assert "StringStartsWith(file_name,shop a/2011-)" in get_physical_plan(lines_df)

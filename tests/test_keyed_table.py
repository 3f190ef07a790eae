"""Tests that keyed table merges are atomic, idempotent and rewrite only affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerwing.sources import storage
from ledgerwing.sources.keyed_table import KeyedTable, read_keyed_table
from ledgerwing.sources.tables import create_dataframe
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "shop string, customer bigint, total double"
INITIAL_ROWS = [
    ("north", 1, 1.0),
    ("north", None, 2.0),
    ("north", 2, None),
    ("south", 1, 4.0),
]


def make_changes_df(table: KeyedTable, *rows: tuple):
    return create_dataframe(table.spark, rows, SCHEMA)


def merge(table: KeyedTable, rows: list[tuple], batch_id: int) -> None:
    assert table.add(make_changes_df(table, *rows), {"feed": batch_id})
    table.fold()


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    path = str(tmp_path / "table")
    merge_rules = {"total": "sum"}
    keyed_table = KeyedTable(
        spark, path, DataType.fromDDL(SCHEMA), merge_rules, F.col("shop")
    )
    assert keyed_table.read().isEmpty()
    merge(keyed_table, INITIAL_ROWS, 0)
    return keyed_table


def test_upsert_results_match_before_and_after_compaction(table):
    new_rows = [(None, 3, 5.0), ("a/b*", 3, 6.0)]
    late_rows = [
        ("north", None, 9.0),
        ("north", 1, None),
        ("north", 2, None),
        *new_rows,
    ]
    expected = [INITIAL_ROWS[0], ("north", None, 11.0), *INITIAL_ROWS[2:], *new_rows]
    table.add(make_changes_df(table, *late_rows), {"late": 0})
    assert_same_rows(collect_tuples(table.read()), expected)
    table.fold()
    assert_same_rows(
        collect_tuples(table.spark.read.parquet(*table.read().inputFiles())), expected
    )


def test_each_column_is_merged_by_its_own_rule(spark, tmp_path):
    df = create_dataframe(
        spark, [(1, 2, 2), (1, 5, 5)], "day int, total bigint, top int"
    )
    merge_rules = {"total": "sum", "top": "max"}
    table = KeyedTable(spark, str(tmp_path), df.schema, merge_rules, F.col("day"))
    table.add(df, {"feed": 0})
    table.add(df.filter("top = 2"), {"feed": 1})
    assert collect_tuples(read_keyed_table(spark, table.path)) == [(1, 9, 5)]


def test_replayed_or_stale_batch_writes_nothing(table):
    table.add(make_changes_df(table, ("north", 1, 1.0)), {"feed": 1})
    files_before = set(Path(table.path).rglob("*"))
    assert not table.add(make_changes_df(table, ("north", 1, 1.0)), {"feed": 1})
    assert not table.add(make_changes_df(table, *INITIAL_ROWS), {"feed": 0})
    assert set(Path(table.path).rglob("*")) == files_before


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(table):
    snapshot_df = table.read()
    already_superseded = table.superseded_folders()
    merge(table, [("north", 1, 7.0)], 1)
    unchanged_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert unchanged_files == {
        file for file in snapshot_df.inputFiles() if "south" in file
    }
    assert_same_rows(collect_tuples(snapshot_df), INITIAL_ROWS)
    superseded = table.superseded_folders()
    assert {Path(f).name for f in superseded if f not in already_superseded} == {
        "partition=north",
        "batch",
    }
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_write_that_fails_before_commit_can_be_retried(table, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    late_df = make_changes_df(table, ("south", 1, 1.0))
    for write in (lambda: table.add(late_df, {"late": 0}), table.fold):
        rows_before = collect_tuples(table.read())
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(storage, "publish_text", raise_connection_error)
            write()
        assert_same_rows(collect_tuples(table.read()), rows_before)
        write()
        assert_same_rows(
            collect_tuples(table.read()), [*INITIAL_ROWS[:3], ("south", 1, 5.0)]
        )


def test_add_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="Expected the columns"):
        table.add(make_changes_df(table).drop("total"), {"feed": 1})


def test_reopened_table_enforces_original_schema(table):
    refunds_df = make_changes_df(table, *INITIAL_ROWS).withColumnRenamed(
        "total", "refund"
    )
    reopened = KeyedTable(
        table.spark, table.path, refunds_df.schema, {"refund": "sum"}, table.partition
    )
    with pytest.raises(ValueError, match="Expected the columns"):
        reopened.add(refunds_df, {"refunds": 0})


def test_read_keyed_table_requires_only_path(table):
    assert_same_rows(
        collect_tuples(read_keyed_table(table.spark, table.path)), INITIAL_ROWS
    )
    with pytest.raises(FileNotFoundError):
        read_keyed_table(table.spark, f"{table.path}-misspelt")


def test_partition_directory_collisions_do_not_lose_rows(table):
    colliding_rows = [("a/b", 1, 1.0), ("a*b", 1, 2.0), ("", 1, 3.0), (None, 1, 4.0)]
    for batch_id, row in enumerate(colliding_rows, 1):
        merge(table, [row], batch_id)
    assert_same_rows(collect_tuples(table.read()), INITIAL_ROWS + colliding_rows)


def test_compaction_writes_one_file_per_small_partition(table):
    fragmented_df = table.spark.range(0, 400, 1, 20).selectExpr(
        "'east' shop", "id customer", "1D total"
    )
    table.add(fragmented_df, {"east": 0})
    table.fold()
    assert len(table.read().inputFiles()) == 3


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    storage.publish_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, path, "second")
    assert storage.read_text(spark, path) == "première"


def test_table_detects_other_writers_commits_without_listing_all_versions(
    table, monkeypatch
):
    other_writer = KeyedTable(
        table.spark, table.path, table.schema, table.rules, table.partition
    )
    merge(other_writer, [("east", 1, 1.0)], 1)
    monkeypatch.setattr(
        storage, "children", lambda *_: pytest.fail("All versions were listed")
    )
    table.add(make_changes_df(table, ("east", 1, 2.0)), {"feed": 2})
    assert_same_rows(collect_tuples(table.read()), [*INITIAL_ROWS, ("east", 1, 3.0)])

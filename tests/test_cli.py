"""Tests for the CLI: listing and running jobs, executing SQL and updating spend tables."""

import pytest

from ledgerwing import cli
from ledgerwing.plans.catalog import get_jobs
from ledgerwing.sources.keyed_table import read_keyed_table
from ledgerwing.sources.views import register_source_views
from tests import awkward
from tests.support import collect_tuples, write_files, write_tables


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(get_jobs())
    assert all(description.endswith(".") for description in lines[1::2])


def test_run_applies_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    options = ["--set", "count=1", "--set", "order=flight_count asc nulls last"]
    cli.main(
        [
            "run",
            "busiest_flight_rows",
            "--data",
            awkward_dir,
            *options,
            "--output",
            output,
        ]
    )
    assert collect_tuples(spark.read.parquet(output)) == [
        (1, "Zed", "Croatia ", -1, "desk/2010-summary")
    ]


def test_only_non_string_parameters_are_parsed_as_json():
    fill_job = get_jobs()["fill_missing_codes"]
    split_job = get_jobs()["invoice_key_split"]
    assert cli.parse_job_arguments(fill_job, ["placeholder=0"]) == {"placeholder": "0"}
    assert cli.parse_job_arguments(split_job, ["weights=[1, 2]"]) == {"weights": [1, 2]}


@pytest.mark.parametrize(
    ("setting", "complaint"), [("size=3", "no parameter"), ("count=x", "JSON")]
)
def test_invalid_parameter_is_reported_before_spark_starts(capsys, setting, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "flight_preview", "--data", "unused", "--set", setting])
    assert complaint in capsys.readouterr().err


def test_sql_registers_views_for_tables_and_feeds_in_data_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", invoice_lines=[awkward.line()])
    write_files(
        tmp_path / "data/flight_csv", {"a.csv": [awkward.FLIGHT_HEADER, "Hub,Isle,4"]}
    )
    output = str(tmp_path / "result")
    query = "SELECT flight_count + (SELECT count(*) FROM invoice_lines) AS n FROM flight_csv"
    cli.main(["sql", query, "--data", data_dir, "--output", output])
    assert collect_tuples(spark.read.parquet(output)) == [(5,)]
    assert register_source_views(spark, data_dir) == ["invoice_lines", "flight_csv"]


def test_merge_is_idempotent_per_batch_name_and_result_is_queryable(spark, tmp_path):
    batch_dir = write_tables(
        tmp_path / "delivery", invoice_lines=[awkward.line(unit_price=2.0)]
    )
    table_dir = str(tmp_path / "spend")
    output = str(tmp_path / "result")
    for batch_name in ("monday", "monday", "tuesday"):
        cli.main(["merge", batch_dir, "--name", batch_name, "--into", table_dir])
    query = "SELECT total_cost, line_count FROM spend"
    cli.main(["sql", query, "--table", "spend", table_dir, "--output", output])
    assert collect_tuples(spark.read.parquet(output)) == [(4.0, 2)]


def test_watch_processes_only_new_files_on_restart(spark, tmp_path):
    csv_lines = [awkward.INVOICE_HEADER, "1,001,KITE,2,2011-06-30 09:30:00,1.5,7.0"]
    table_dir = str(tmp_path / "spend")
    for run_number in (1, 2):
        input_dir = write_files(
            tmp_path / "inbox", {f"shop/{run_number}.csv": csv_lines}
        )
        cli.main(
            [
                "watch",
                "live-spend",
                "--csv",
                "--inbox",
                input_dir,
                "--home",
                table_dir,
                "--catch-up",
            ]
        )
        assert collect_tuples(
            read_keyed_table(spark, table_dir).select("total_cost")
        ) == [(3.0 * run_number,)]


def test_watch_closed_days_excludes_open_windows(spark, tmp_path):
    lines = [awkward.line(invoice_date=day) for day in ("2011-06-01", "2011-06-05")]
    input_dir = write_tables(tmp_path / "inbox", invoice_lines=lines)
    table_dir = str(tmp_path / "closed")
    cli.main(
        [
            "watch",
            "closed-days",
            "--inbox",
            input_dir,
            "--home",
            table_dir,
            "--catch-up",
        ]
    )
    assert [
        row.window_start.day for row in spark.read.parquet(table_dir).collect()
    ] == [1]

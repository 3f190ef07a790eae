"""Run named jobs, SQL queries, merges and streaming jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.plans.catalog import get_jobs
from ledgerwing.session import build_session, local_settings
from ledgerwing.sources.csv_files import stream_csv
from ledgerwing.sources.feeds import INVOICE_SCHEMA
from ledgerwing.sources.keyed_table import read_keyed_table
from ledgerwing.sources.spend_table import merge_invoice_batch
from ledgerwing.sources.tables import INVOICE_LINES, register_temp_view
from ledgerwing.sources.text_files import FolderFiles
from ledgerwing.sources.views import register_source_views
from ledgerwing.streaming import arrivals
from ledgerwing.streaming.sinks import await_query
from ledgerwing.streaming.spend import start_closed_days, start_live_spend

_STREAMING_JOBS = {"live-spend": start_live_spend, "closed-days": start_closed_days}


class UsageError(ValueError):
    """Raised when command-line arguments are invalid."""


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs. String parameters are used as is; others are parsed as JSON."""
    params, job_kwargs = _get_job_parameters(job), {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in params:
            raise UsageError(
                f"{job.__name__} has no parameter {name!r}; it has {list(params)}"
            )
        is_string = params[name].annotation in (str, str | None)
        try:
            job_kwargs[name] = value if is_string else json.loads(value)
        except json.JSONDecodeError:
            raise UsageError(f"{name} must be written as JSON, got {value!r}") from None
    return job_kwargs


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _create_session(request: argparse.Namespace, app_name: str) -> SparkSession:
    return build_session(
        app_name, local_settings(request.local) if request.local else None
    )


def _output_result(result_df: DataFrame, request: argparse.Namespace) -> None:
    if request.output:
        result_df.write.parquet(request.output)
    elif request.explain:
        result_df.explain("formatted")
    else:
        result_df.show(request.show, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List all jobs with their parameters and descriptions."""
    for name, job in get_jobs().items():
        print(
            f"{name}({', '.join(_get_job_parameters(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run(request: argparse.Namespace) -> None:
    """Run one job."""
    job = get_jobs()[request.job]
    job_kwargs = parse_job_arguments(job, request.set)
    _output_result(
        job(_create_session(request, request.job), request.data, **job_kwargs), request
    )


def _sql(request: argparse.Namespace) -> None:
    """Run SQL against the tables and feeds in a data directory, or against stored spend tables."""
    spark = _create_session(request, "sql")
    if request.data:
        register_source_views(spark, request.data)
    for name, path in request.table:
        register_temp_view(read_keyed_table(spark, path), name)
    _output_result(spark.sql(request.query), request)


def _merge(request: argparse.Namespace) -> None:
    """Merge a batch of invoice lines into a spend table, skipping it if already merged."""
    reader = _create_session(request, "merge").read.schema(INVOICE_LINES.schema)
    merge_invoice_batch(request.into, reader.parquet(request.delivery), request.name)


def _watch(request: argparse.Namespace) -> None:
    """Stream invoice files from an input directory into a spend table."""
    if request.csv and request.stream == "closed-days":
        raise UsageError(
            "closed-days needs the file_date of each line, which CSV files lack"
        )
    spark = _create_session(request, request.stream)
    if request.csv:
        files = FolderFiles(spark, request.inbox)
        lines_df = stream_csv(files, INVOICE_SCHEMA, request.files_per_batch or 1)
    else:
        lines_df = arrivals.watch(
            spark, request.inbox, INVOICE_LINES.schema, request.files_per_batch
        )
    await_query(
        _STREAMING_JOBS[request.stream](
            lines_df, request.home, catch_up=request.catch_up
        )
    )


def _parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print the first rows"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the result's plan"
    )

    parser = argparse.ArgumentParser(prog="ledgerwing", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_command("list", _list)

    add_arg = add_command("run", _run, output_parser)
    add_arg("job", choices=list(get_jobs()), metavar="JOB")
    add_arg("--data", required=True, help="folder with the tables and feeds")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="text or JSON value",
    )

    add_arg = add_command("sql", _sql, output_parser)
    add_arg("query")
    add_arg("--data", help="folder with the tables and feeds")
    add_arg("--table", action="append", default=[], nargs=2, metavar=("NAME", "PATH"))

    add_arg = add_command("merge", _merge, spark_parser)
    add_arg("delivery", help="Parquet file or folder of invoice lines")
    add_arg("--name", required=True, help="what the table knows this delivery by")
    add_arg("--into", required=True, help="folder of the spend table")

    add_arg = add_command("watch", _watch, spark_parser)
    add_arg("stream", choices=list(_STREAMING_JOBS))
    add_arg(
        "--inbox",
        required=True,
        help="folder, or pattern of folders, in which files arrive",
    )
    add_arg("--home", required=True, help="folder for the stream's table and progress")
    add_arg("--csv", action="store_true", help="the files are CSV, not Parquet")
    add_arg(
        "--files-per-batch",
        type=int,
        help="by default one CSV file, or all Parquet files",
    )
    add_arg(
        "--catch-up",
        action="store_true",
        help="stop after the files that are there now",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = _parser()
    request = parser.parse_args(argv)
    try:
        request.action(request)
    except UsageError as exc:
        parser.error(str(exc))

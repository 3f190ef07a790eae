"""Run a corpus job from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerwing.cli import UsageError, parse_job_arguments
from ledgerwing.llm import jobs
from ledgerwing.session import build_session, local_settings

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if name.startswith(("document_", "embedding_", "conversation_"))
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="ledgerwing.llm", description=__doc__)
    parser.add_argument("job", choices=list(JOBS))
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(JOBS[args.job], args.set)
    except UsageError as exc:
        parser.error(str(exc))
    spark = build_session(args.job, local_settings(args.local) if args.local else None)
    JOBS[args.job](spark, args.data, **job_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()

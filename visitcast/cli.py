"""Command-line interface to list jobs, run a job, or import a CSV file into the appointments table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from visitcast.plans import (
    clusters,
    evaluation,
    features,
    frontdesk,
    history,
    ingest,
    models,
    splits,
    streams,
    weather,
)
from visitcast.session import start_session
from visitcast.sources.exports import read_appointments_csv
from visitcast.sources.tables import get_table_path

_PLAN_MODULES = (
    ingest,
    features,
    history,
    splits,
    clusters,
    models,
    evaluation,
    weather,
    frontdesk,
    streams,
)
_JOB_OPTIONS = ("output_dir", "horizons", "horizon", "overwrite", "today", "candidates")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _PLAN_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("visitcast").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
    elif args.command == "import-csv":
        valid_df, quarantine_df = read_appointments_csv(
            start_session(args.master), args.csv_path
        )
        for name, df in {
            "import_quarantine": quarantine_df,
            "appointments": valid_df,
        }.items():
            df.write.mode("append").parquet(get_table_path(args.data_dir, name))
            print(f"{df.count()} lines added to {name}")
    else:
        job = get_jobs()[args.job]
        options = {
            name: getattr(args, name)
            for name in _JOB_OPTIONS
            if getattr(args, name) is not None
        }
        for name in options.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
        result = job(start_session(args.master), args.data_dir, **options)
        if args.save_result:
            result.write.parquet(args.save_result)
        else:
            result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitcast", description="Forecast missed clinic appointments."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")

    csv_parser = subparsers.add_parser(
        "import-csv",
        help="add a CSV file's lines to the appointments or the quarantine",
    )
    csv_parser.add_argument("csv_path")
    csv_parser.add_argument("data_dir")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job stores its tables and models"
    )
    run_parser.add_argument(
        "--horizons",
        type=int,
        nargs="+",
        help="days ahead, for jobs on several horizons",
    )
    run_parser.add_argument(
        "--horizon", type=int, help="days ahead, for jobs on one horizon"
    )
    run_parser.add_argument(
        "--overwrite",
        action=argparse.BooleanOptionalAction,
        help="rebuild stored features",
    )
    run_parser.add_argument(
        "--today", type=date.fromisoformat, help="the day to take for today"
    )
    run_parser.add_argument(
        "--candidates", type=int, help="the number of settings that a search tries"
    )
    run_parser.add_argument(
        "--save-result",
        metavar="PATH",
        help="write the whole result to a new Parquet table",
    )
    return parser

"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from floorboard.catalog import JobFunction, jobs, get_job_description
from floorboard.functions.clock import parse_day
from floorboard.session import build_session
from floorboard.sources.scratch import SHARED_DIR_SETTING, scratch_scope
from floorboard.sources.tables import SchemaError, Sources

_ARG_PARSERS = {date: parse_day, int: int, float: float, str: str}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": False},
    "csv": {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False},
}
_MAX_SHOW_ROWS = 50
# Run date options are required, so that omitting one cannot silently report on the wrong date.
_RUN_DATE_PARAMS = ("report_date", "report_dates", "last_date", "forecast_date")


def _get_job_options(job: JobFunction) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    if param.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    arg_type = (typing.get_args(param.annotation) or (param.annotation,))[0]
    is_list = typing.get_origin(param.annotation) is Sequence
    if param.name in _RUN_DATE_PARAMS:
        nargs = "+" if is_list else None
        parser.add_argument(
            flag, type=parse_day, nargs=nargs, required=True, help="YYYY-MM-DD or today"
        )
        return
    default = " ".join(map(str, param.default)) if is_list else param.default
    if default is None and param.name.endswith("_dir"):
        default = f"a new folder under {SHARED_DIR_SETTING}"
    parser.add_argument(
        flag,
        type=_ARG_PARSERS[arg_type],
        nargs="*" if is_list else None,
        default=param.default,
        help=None if default is None else f"default: {default}",
    )


def build_parser(
    commands: Mapping[str, JobFunction] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to the sales floor jobs."""
    parser = argparse.ArgumentParser(
        prog="floorboard", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (commands or jobs()).items():
        command = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        command.add_argument(
            "data_dir", help="folder of the source tables, or catalog:<namespace>"
        )
        command.add_argument(
            "--output", help="new folder for the result; without it, it is shown"
        )
        command.add_argument("--format", choices=_WRITE_OPTIONS, default="parquet")
        for param in _get_job_options(job):
            _add_option(command, param)
    return parser


def run_command(
    spark: SparkSession, job: JobFunction, args: argparse.Namespace
) -> None:
    """Run a job with parsed arguments, write or show its result, and clean up scratch tables."""
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_options(job)
    }
    with scratch_scope():
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.save(
                args.output, args.format, **_WRITE_OPTIONS[args.format]
            )
        else:
            result_df.show(_MAX_SHOW_ROWS)


def main(argv: Sequence[str] | None = None) -> int:
    """Validate the source schemas and run the requested job."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"floorboard {args.job}")
    sources = Sources(spark, args.data_dir)
    try:
        sources.check(*sources.present())
    except SchemaError as error:
        print(error, file=sys.stderr)
        return 1
    run_command(spark, jobs()[args.job], args)
    return 0

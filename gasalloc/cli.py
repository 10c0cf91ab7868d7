"""Daily gas allocation on Spark."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gasalloc.modes import BEST
from gasalloc.periods import Period
from gasalloc.plans.catalog import JOBS
from gasalloc.runs.allocation import AllocationRun
from gasalloc.runs.observatory import run_by_observatory
from gasalloc.runs.snapshot import (
    allocate_snapshot,
    run_snapshot,
    write_segment_extracts,
)
from gasalloc.session import build_session
from gasalloc.sources.inputs import TABLE_NAMES, Inputs
from gasalloc.sources.sinks import write_csv
from gasalloc.sources.tables import list_superseded_folders


def _resolve_inputs(spark: SparkSession, arguments: argparse.Namespace) -> Inputs:
    defaults = (
        Inputs.in_folder(spark, arguments.data) if arguments.data else Inputs(spark)
    )
    overrides = {
        name: getattr(arguments, name) for name in (*TABLE_NAMES, "weather_before")
    }
    return replace(
        defaults, **{name: value for name, value in overrides.items() if value}
    )


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run = AllocationRun(
        _resolve_inputs(spark, arguments),
        Period.parse(*arguments.window),
        arguments.mode,
        arguments.output,
    )
    if arguments.resume:
        run.resume()
    else:
        run.publish()


def _snapshot_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = _resolve_inputs(spark, arguments)
    window = Period.parse(*arguments.window)
    run_snapshot(inputs, window, arguments.mode, arguments.output)
    if arguments.extracts:
        write_segment_extracts(
            allocate_snapshot(inputs, window, arguments.mode), arguments.output
        )


def _observatory_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_by_observatory(
        _resolve_inputs(spark, arguments), arguments.output, arguments.stamp
    )


def _job_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    options = {
        name: value
        for name in ("window", "mode", "inbox", "output")
        if (value := getattr(arguments, name))
    }
    unsupported_flags = [
        f"--{name}" for name in options if name not in inspect.signature(job).parameters
    ]
    if unsupported_flags:
        raise ValueError(
            f"{arguments.name} does not take {', '.join(unsupported_flags)}"
        )
    if arguments.window:
        options["window"] = Period.parse(*arguments.window)
    result = job(spark, _resolve_inputs(spark, arguments), **options)
    if arguments.result:
        write_csv(result, arguments.result)
    else:
        result.show(truncate=False)


def _superseded_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in list_superseded_folders(spark, arguments.folder):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    window_kwargs = {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the first and last gas day, as yyyy-MM-dd or yyyyMMdd",
    }

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", help="a folder that holds the input tables under their usual names"
    )
    for field_name, table in TABLE_NAMES.items():
        flag = "--" + field_name.removesuffix("_path").replace("_", "-")
        input_parser.add_argument(
            flag,
            dest=field_name,
            metavar="PATH",
            help=f"where {table} is, if not in the data folder",
        )
    input_parser.add_argument(
        "--weather-before",
        metavar="STAMP",
        help="ignore the weather issued from this stamp on",
    )

    output_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    output_parser.add_argument(
        "--output", required=True, help="the folder to publish into"
    )

    window_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    window_parser.add_argument("--window", required=True, **window_kwargs)
    window_parser.add_argument(
        "--mode", default=BEST, help="best, cons, prev, or a series such as p1_11"
    )

    parser = argparse.ArgumentParser(prog="gasalloc", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[window_parser],
        help="allocate the registry with validity intervals",
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="work month by month and keep completed months",
    )
    run_parser.set_defaults(action=_run_command)

    snapshot_parser = subparsers.add_parser(
        "snapshot",
        parents=[window_parser],
        help="allocate the registry without validity dates",
    )
    snapshot_parser.add_argument(
        "--extracts",
        action="store_true",
        help="also write the detail and its capped extracts",
    )
    snapshot_parser.set_defaults(action=_snapshot_command)

    observatory_parser = subparsers.add_parser(
        "observatory", parents=[output_parser], help="allocate on measured weather"
    )
    observatory_parser.add_argument(
        "--stamp", help="the name of this run's folder; by default the current time"
    )
    observatory_parser.set_defaults(action=_observatory_command)

    job_parser = subparsers.add_parser(
        "job", parents=[input_parser], help="run one of the ready-made jobs"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--window", **window_kwargs)
    job_parser.add_argument(
        "--mode", help="the weather to use, for the jobs that have a choice"
    )
    job_parser.add_argument(
        "--inbox", help="the folder in which a stream's Parquet files arrive"
    )
    job_parser.add_argument(
        "--output", help="the folder in which the job keeps the tables that it stores"
    )
    job_parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the returned rows here as CSV instead of printing some",
    )
    job_parser.set_defaults(action=_job_command)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of stored tables that are no longer needed"
    )
    superseded_parser.add_argument(
        "folder", help="the output folder of one or more jobs"
    )
    superseded_parser.set_defaults(action=_superseded_command)

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"gasalloc: {error}\n")

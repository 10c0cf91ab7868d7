"""Run a corpus job over a folder of tables and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gasalloc.llm.jobs import JOBS
from gasalloc.session import build_session
from gasalloc.sources.sinks import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gasalloc.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data",
            required=True,
            help="the folder that holds documents, labels and pages",
        )
        job_parser.add_argument(
            "--result", required=True, help="where to write the returned rows"
        )
        if "output" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output",
                help="an empty folder in which to keep the archives or the model",
            )
    options = vars(parser.parse_args(argv))
    job, data_dir, result_path = (
        options.pop(name) for name in ("job", "data", "result")
    )
    publish_table(
        JOBS[job](
            SparkSession.getActiveSession() or build_session(), data_dir, **options
        ),
        result_path,
    )


if __name__ == "__main__":
    main()

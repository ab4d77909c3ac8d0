"""Command-line interface. Each job is exposed as a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tunefold.errors import TunefoldError
from tunefold.jobs import JOBS, Jobs
from tunefold.sources import files
from tunefold.sources.parquet import write_table

_MAX_DISPLAY_ROWS = 40

# Help text for shared options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "out_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "models_dir": "use the models that a training job wrote here, with their dictionaries",
    "index_dir": "read the indexed plays that an indexing job wrote here",
    "model": "the model's name, if not the one in service",
    "k": "list length",
    "skip": "how many models to leave out at the start",
    "reg": "regularisation",
    "alpha": "confidence per unit of weight",
    "rank": "length of the vectors",
    "files_per_batch": "most feed files in one micro-batch",
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tunefold", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet table instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunefold").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tunefold {name}").getOrCreate()
    try:
        if result_path:
            files.require_absent(spark, result_path)
            write_table(jobs[name](spark, **options), result_path)
        else:
            jobs[name](spark, **options).show(_MAX_DISPLAY_ROWS, truncate=40)
    except TunefoldError as exc:
        print(f"{name}: {exc}", file=sys.stderr)
        return 1
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=next(iter(get_args(annotation)), annotation),
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help=_OPTION_HELP.get(parameter.name, "")
        + ("" if parameter.default is None else " (default: %(default)s)"),
    )

"""Command-line interface: ``reviewlens JOB --input FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import (
    estimates,
    evaluation,
    factors,
    ingest,
    models,
    preparation,
    products,
    reports,
    streams,
    studies,
    text,
)
from reviewlens.sources.files import join_path
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import SchemaError

_JOB_MODULES = (
    studies,
    ingest,
    preparation,
    reports,
    products,
    factors,
    text,
    models,
    evaluation,
    estimates,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a public function defined in a ``plans`` module."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _writes_output(job: Callable) -> bool:
    """Return whether ``job`` takes an ``output_dir`` to persist data for later runs."""
    return "output_dir" in inspect.signature(job).parameters


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of ``job``, inferring the type from its default."""
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        help_text = "default: %(default)s"
        if isinstance(default, bool):
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", type=type(default[0]), default=default, help=help_text
            )
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewlens", description="Run a review analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=_writes_output(job),
            help="the folder below which the job writes",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print (default: %(default)s)",
        )
        _add_job_options(subparser, job)
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no ``output_dir`` and ``--output`` is set, write ``<job>.parquet`` there."""
    job = get_jobs()[args.job]
    options = {name: getattr(args, name) for name in job.__kwdefaults__ or {}}
    if _writes_output(job):
        return job(spark, args.input, args.output, **options)
    result = job(spark, args.input, **options)
    return (
        write_table(result, join_path(args.output, f"{args.job}.parquet"))
        if args.output
        else result
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. The master URL and resources come from the Spark configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"reviewlens {args.job}").getOrCreate()
    try:
        result = _run_job(spark, args)
    except (SchemaError, AnalysisException, FileExistsError) as error:
        print(f"reviewlens: {error}", file=sys.stderr)
        return 1
    if args.show:
        result.show(args.show, truncate=60)
    return 0

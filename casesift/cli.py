"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin

from casesift.catalog import Job, get_all_jobs
from casesift.errors import JobError
from casesift.execution import temporary_intermediates
from casesift.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job and return the exit code. `jobs` defaults to the case report jobs."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("casesift").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_parameters(args.job)
    }
    try:
        with temporary_intermediates(spark):
            result_df = args.job(spark, args.data_dir, **job_kwargs)
            if args.save:
                result_df.write.save(args.save, args.format, header=True)
            else:
                result_df.show(args.show, truncate=60)
    except JobError as error:
        print(f"casesift: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "casesift", description="Run a Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input")
        for parameter in _get_keyword_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **_get_argparse_kwargs(parameter)
            )
        _add_common_options(subparser)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    common.add_argument(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="format for --save",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    common.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    common.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` kwargs for a parameter annotated as `bool`, `T`, `T | None` or `Sequence[T]`."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": next(iter(get_args(annotation)), annotation),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "help": None if parameter.default is None else "default: %(default)s",
    }


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value

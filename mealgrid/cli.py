"""Run a job: ``python -m mealgrid <job> --data-dir <folder> [options]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from mealgrid.registry import ANY_FOLDER, TABLES, Job, find_jobs
from mealgrid.session import build_session

# Keyword-only job parameters of these types are exposed as CLI options.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="mealgrid", description="Menus, orders and reports for many sites."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or find_jobs(ANY_FOLDER)).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-to",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments before starting Spark, then run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and param_type in ARGPARSE_KWARGS_BY_TYPE
        ):
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **ARGPARSE_KWARGS_BY_TYPE[param_type],
            )
        elif name.endswith(ANY_FOLDER):
            subparser.add_argument(
                flag,
                required=True,
                help=f"folder of input {'tables' if name == TABLES else 'files'}",
            )

"""Command-line interface (``JOB SOURCE [options]``) for a set of jobs."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from trailweave.jobs import Job
from trailweave.session import create_session


def run_job(program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None) -> None:
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trailweave").setLevel(logging.INFO)
    result_df = job(create_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


def _build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per optional job parameter."""
    parser = argparse.ArgumentParser(program)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "output":
        parser.add_argument(
            flag, required=True, help="folder in which the job publishes"
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        is_list = isinstance(default, Sequence) and not isinstance(default, str)
        parser.add_argument(
            flag,
            type=type(default[0] if is_list else default),
            nargs="+" if is_list else None,
            default=default,
            help=f"default: {' '.join(map(str, default)) if is_list else default}",
        )

"""Command-line interface: ``python -m trailmill <job> <data_dir> [options]``."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence

from trailmill.plans.index import all_jobs
from trailmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="trailmill",
        description="Load, check and analyse GPS recordings with Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print otherwise"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs_by_type = {
        bool: {"action": "store_true"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help="default: %(default)s",
        **kwargs_by_type.get(param_type, {"type": param_type}),
    )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, master, output, n_rows = map(options.pop, ("job", "master", "output", "show"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trailmill").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(n_rows, truncate=False)

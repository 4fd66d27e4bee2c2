"""Run clustering and anomaly detection jobs on tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from clusterwatch import plans, streaming
from clusterwatch.session import build_session

# A job is a function whose first two parameters are a SparkSession and one of these inputs.
INPUTS = {
    "data_dir": "folder of the Parquet tables",
    "captures": "folder of the CSV capture files",
    "table": "a Parquet table with any schema",
}

# argparse options for a job's remaining parameters, keyed by type annotation.
PARAMETERS = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Iterable[date]": {"type": date.fromisoformat, "nargs": "+"},
}

SHARED_INPUT_MODULES = ("traffic", "feed")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for _, module_name, _ in iter_modules(package.__path__):
            if module_name in SHARED_INPUT_MODULES:
                continue
            module = import_module(f"{package.__name__}.{module_name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = tuple(inspect.signature(function).parameters)[:2]
                takes_input = leading_params in (
                    ("spark", input_name) for input_name in INPUTS
                )
                if (
                    takes_input
                    and function.__module__ == module.__name__
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one argument per job parameter."""
    parser = argparse.ArgumentParser(prog="clusterwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, input_param, *extra_params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name, help=INPUTS[input_param.name])
        for param in extra_params:
            options = PARAMETERS[param.annotation.removesuffix(" | None")]
            if param.default is param.empty:
                subparser.add_argument(param.name, **options)
            else:
                flag = "--" + param.name.replace("_", "-")
                help_text = "default: %(default)s"
                subparser.add_argument(
                    flag, default=param.default, help=help_text, **options
                )
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clusterwatch").setLevel(logging.INFO)

    result = job(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(25)

"""Command-line interface. Each job and named query is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from tagrip import commands
from tagrip.plans import arms, devices, labelling, loading, staff, trends
from tagrip.session import build_session

MODULES = (commands, labelling, trends, loading, staff, devices, arms)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run a command, then show the first rows of its result or write the full result to ``--output``."""
    arguments = vars(build_parser(modules).parse_args(argv))
    command, master, output, num_rows = (
        arguments.pop(name) for name in ("run", "master", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tagrip").setLevel(logging.INFO)
    result = command(build_session(master), **arguments)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(num_rows, truncate=80)


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagrip", description="Run a job or a named query."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                summary = inspect.getdoc(function).splitlines()[0]
                _add_arguments(
                    subcommands.add_parser(name, help=summary, description=summary),
                    function,
                )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add required parameters as positional arguments, and those with a str, int or float default as options."""
    parser.set_defaults(run=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        choices = (
            get_args(parameter.annotation)
            if get_origin(parameter.annotation) is Literal
            else None
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, choices=choices)
        elif isinstance(default := parameter.default, (str, int, float)):
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                type=type(default),
                default=default,
                choices=choices,
                help=f"default: {default!r}",
            )
    parser.add_argument("--master", help="the Spark master, if not the configured one")
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows to print when there is no --output",
    )

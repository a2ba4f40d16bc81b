"""Command-line interface, generated from the signatures and docstrings in ``tapewick.commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Literal, get_args, get_origin

from tapewick.commands import COMMANDS
from tapewick.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapewick").setLevel(logging.INFO)
    COMMANDS[name](build_session(f"tapewick {name}"), **arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapewick",
        description="Market trade data on Spark: dumps, lake, topics, candles and charts.",
        epilog="A topic is a folder or kafka://host:port/name; "
        "an index is a folder or es://host:port/name.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, func in COMMANDS.items():
        docstring = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(func).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument if it has no default, otherwise as an option."""
    type_origin = get_origin(parameter.annotation)
    type_args = get_args(parameter.annotation)
    option = f"--{parameter.name.replace('_', '-')}"
    if type_origin is Literal:
        parser.add_argument(parameter.name, choices=type_args)
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, nargs="+" if type_origin is list else None)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is None:
        parser.add_argument(option, type=type_args[0])
    else:
        parser.add_argument(
            option,
            type=parameter.annotation,
            default=parameter.default,
            help="default %(default)s",
        )

"""Shared helpers for registering subcommands and parsing their options."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from pathlib import Path

Commands = argparse._SubParsersAction


def add_command(
    subparsers: Commands, handler: Callable[[argparse.Namespace], None]
) -> argparse.ArgumentParser:
    """Register a subcommand, using the handler's name and docstring as its name and help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    """Add a repeatable ``name=value`` option."""
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=help_text
    )


def json_object(path: str) -> dict:
    """Load a JSON object from a local file. Using a file keeps secrets out of the process list."""
    try:
        content = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error
    if not isinstance(content, dict):
        raise argparse.ArgumentTypeError(f"{path} does not hold a JSON object")
    return content


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value

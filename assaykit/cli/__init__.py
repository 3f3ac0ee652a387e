"""Command-line interface. Each module registers a group of related subcommands."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

import assaykit
from assaykit.cli import analytics, loading, publishing, remote


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed ``run`` attribute is the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="assaykit", description=assaykit.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (publishing, loading, remote, analytics):
        module.add_commands(subparsers)
    return parser
